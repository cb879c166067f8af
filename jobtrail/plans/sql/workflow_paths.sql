-- uses: workflow_event_history
WITH routes AS (
    SELECT string_agg(current_step, '>' ORDER BY event_time, entry_id) FILTER (moved) AS path,
        last(workflow_status ORDER BY event_time, entry_id) AS outcome, bool_or(error <> '') AS had_error
    FROM (
        SELECT *, current_step IS DISTINCT FROM
            lag(current_step) OVER (PARTITION BY job_id ORDER BY event_time, entry_id) AS moved
        FROM workflow_event_history
    )
    GROUP BY job_id
)
SELECT path, outcome, count(*) AS jobs, count(*) FILTER (had_error) AS jobs_with_error,
    count(*) / (SELECT count(*) FROM routes) AS share
FROM routes
GROUP BY path, outcome
