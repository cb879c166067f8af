-- uses: workflow_events
SELECT event_id, job_id, row_number() OVER (PARTITION BY job_id ORDER BY entry_id) AS pos, entry_id, current_step,
    current_step_status, workflow_status, error, event_time
FROM workflow_events
WHERE is_first
