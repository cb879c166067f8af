-- uses: workflow_event_history
WITH jobs AS (
    SELECT job_id, workflow_status, ['copy', 'plugin', 'upload', 'delete', 'cleanup', 'completed'] AS steps,
        list_position(steps, current_step) AS reached
    FROM workflow_event_history
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY entry_id DESC) = 1
)
SELECT job_id, pos, step,
    CASE
        WHEN reached IS NULL OR pos > reached THEN 'pending'
        WHEN pos = reached AND workflow_status IN ('finishedWithError', 'failed') THEN 'error'
        WHEN pos < reached OR step = 'completed' THEN 'done'
        ELSE 'active'
    END AS state
FROM (SELECT *, generate_subscripts(steps, 1)::INT AS pos, unnest(steps) AS step FROM jobs)
