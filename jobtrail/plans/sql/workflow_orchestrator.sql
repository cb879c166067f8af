-- uses: step_visits, step_routes
WITH emitted AS (
    SELECT job_id, turn, 0 AS part, step, 'started' AS step_status, NULL AS error, entered_at FROM step_visits
    UNION ALL
    SELECT job_id, turn, 1, step, 'finishedWithError', nullif(error, ''), entered_at
    FROM step_visits JOIN step_routes USING (job_id, step)
    WHERE error IS NOT NULL
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY turn, part)::INT AS pos, step AS current_step,
    step_status AS current_step_status, 'running' AS workflow_status, error,
    sha256(concat_ws('|', job_id, step, step_status, 'running', coalesce(error, '')))[:24] AS event_id,
    entered_at AS event_time
FROM emitted
