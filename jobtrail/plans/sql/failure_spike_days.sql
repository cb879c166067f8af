-- uses: step_durations
WITH days AS (
    SELECT ended_at::DATE AS day, job_type, count(*) AS ended,
        count(*) FILTER (outcome <> 'finishedSuccessfully') AS failed
    FROM step_durations
    WHERE outcome IS NOT NULL
    GROUP BY ALL
)
SELECT d.day, d.job_type, d.ended, d.failed, coalesce(sum(b.ended), 0)::BIGINT AS base_ended,
    coalesce(sum(b.failed), 0)::BIGINT AS base_failed,
    d.failed >= 3 AND base_ended > 0 AND d.failed * base_ended > 2 * base_failed * d.ended AS spike
FROM days d LEFT JOIN days b ON b.job_type = d.job_type AND b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY d.day, d.job_type, d.ended, d.failed
