-- uses: workflow_submit, all_events, latest_statuses, workflow_event_history, rated_lines
WITH statuses AS (
    SELECT job_id, count(*) AS reported, count(*) FILTER (status IN ('finishedWithError', 'undefined')) AS failed,
        max(status) FILTER (job_type = 'plugin') AS plugin_status
    FROM latest_statuses
    GROUP BY job_id
), states AS (
    FROM workflow_event_history QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY entry_id DESC) = 1
), logs AS (
    SELECT job_id, count(*) AS logged, count(*) FILTER (severity = 'error') AS errors,
        first(line ORDER BY event_time, entry_id) FILTER (severity = 'error') AS first_error
    FROM rated_lines
    WHERE is_first
    GROUP BY job_id
)
SELECT job_id, auid, image, coalesce(reported, 0)::INT AS steps, coalesce(failed, 0)::INT AS failed_steps,
    plugin_status, states.current_step, workflow_status, coalesce(logged, 0) AS lines,
    coalesce(errors, 0) AS error_lines, first_error
FROM (SELECT job_id FROM workflow_submit UNION SELECT job_id FROM all_events)
LEFT JOIN workflow_submit USING (job_id)
LEFT JOIN statuses USING (job_id)
LEFT JOIN states USING (job_id)
LEFT JOIN logs USING (job_id)
WHERE job_id <> ''
