-- uses: workflow_event_history, latest_statuses, log_consumer
WITH newest AS (
    SELECT job_id, current_step, workflow_status, epoch_us(TIMESTAMP '2026-05-01') - epoch_us(event_time) AS idle_us,
        current_step AS job_type
    FROM workflow_event_history
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, entry_id DESC) = 1
), last_lines AS (
    SELECT job_id, job_type, max(event_time) AS last_line_at FROM log_consumer GROUP BY ALL
)
SELECT job_id, current_step, idle_us, status AS step_status, last_line_at,
    CASE
        WHEN current_step = 'cleanup' THEN 'cleanup_pending'
        WHEN status IS NULL THEN 'no_container'
        WHEN terminal THEN 'missed_end'
        ELSE 'no_end_reported'
    END AS diagnosis
FROM newest LEFT JOIN latest_statuses USING (job_id, job_type) LEFT JOIN last_lines USING (job_id, job_type)
WHERE workflow_status = 'running' AND idle_us > 3600000000
