-- uses: log_events
WITH gaps AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER step) > 60000000 AS begins
    FROM log_events
    WHERE is_first AND NOT eos
    WINDOW step AS (PARTITION BY job_id, job_type ORDER BY event_time)
)
SELECT job_id, job_type, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS lines
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY job_id, job_type ORDER BY event_time) AS burst FROM gaps)
GROUP BY job_id, job_type, burst
