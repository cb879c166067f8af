-- uses: log_events
SELECT job_id, job_type, count(*) FILTER (failed) AS pending, count(*) FILTER (NOT eos AND NOT failed) AS lines_before,
    count(*) FILTER (NOT eos) AS lines_after, bool_or(eos AND NOT failed) AS marked_before, bool_or(eos) AS marked_after
FROM (SELECT *, added_at >= '2026-03-01' AND added_at < '2026-03-15' AS failed FROM log_events)
GROUP BY job_id, job_type
