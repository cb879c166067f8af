-- uses: step_durations
WITH parts AS (
    SELECT job_type, midnight::DATE AS day, greatest(started_at, midnight) AS since,
        least(ended_at, midnight + INTERVAL 1 DAY) AS until
    FROM (
        SELECT *, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
        FROM step_durations
        WHERE run_us > 0
    )
), levels AS (
    SELECT day, job_type, instant, count(*) AS level
    FROM (SELECT DISTINCT day, job_type, since AS instant FROM parts) JOIN parts USING (day, job_type)
    WHERE since <= instant AND instant < until
    GROUP BY day, job_type, instant
), busy AS (
    SELECT day, job_type, sum(epoch_us(until) - epoch_us(since))::BIGINT AS busy_us FROM parts GROUP BY ALL
)
SELECT day, job_type, level AS peak, instant AS peak_at, busy_us
FROM levels JOIN busy USING (day, job_type)
QUALIFY row_number() OVER (PARTITION BY day, job_type ORDER BY level DESC, instant) = 1
