-- uses: step_durations, log_consumer
WITH steps AS (
    SELECT *, coalesce(ended_at, TIMESTAMP '2026-05-01') AS stop FROM step_durations WHERE stop > started_at
), signs AS (
    SELECT job_id, job_type, ended_at, unnest([started_at, stop]) AS moment FROM steps
    UNION
    SELECT job_id, job_type, ended_at, event_time
    FROM steps JOIN log_consumer USING (job_id, job_type)
    WHERE event_time BETWEEN started_at AND stop
)
SELECT job_id, job_type, lag(moment) OVER (PARTITION BY job_id, job_type ORDER BY moment) AS silent_from,
    moment AS silent_until, ended_at IS NULL AND moment = TIMESTAMP '2026-05-01' AS ongoing
FROM signs
QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 300000000
