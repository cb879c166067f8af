-- uses: workflow_events
SELECT entry_id, shard, event_id, job_id, current_step, current_step_status, workflow_status, error, event_time,
    added_at
FROM workflow_events
