-- uses: workflow_event_history
WITH completions AS (
    FROM (
        SELECT *, epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY job_id)) AS latency
        FROM workflow_event_history
    )
    WHERE current_step = 'completed'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time, entry_id) = 1
)
SELECT day, workflow_status, len(times) AS jobs, times[ceil(0.50 * jobs)::BIGINT] AS p50_us,
    times[ceil(0.95 * jobs)::BIGINT] AS p95_us, times[jobs] AS max_us
FROM (
    SELECT event_time::DATE AS day, workflow_status, list(latency ORDER BY latency) AS times
    FROM completions
    GROUP BY ALL
)
