-- uses: calls, workflow_events
SELECT call_id, c.job_id, arg_max(e.current_step, entry_id) AS current_step,
    coalesce(arg_max(workflow_status, entry_id), 'not_found') AS status,
    arg_min(event_time, entry_id) AS created_at, arg_max(event_time, entry_id) AS updated_at
FROM calls c LEFT JOIN workflow_events e ON e.job_id = c.job_id AND is_first AND added_at <= read_at
WHERE endpoint = 'workflow_state'
GROUP BY call_id, c.job_id
