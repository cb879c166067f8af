-- uses: forwarded_logs
SELECT job_id, job_type, count(*) FILTER (NOT eos) AS lines,
    count(DISTINCT event_id) FILTER (NOT eos) AS distinct_lines, sum(strlen(line))::BIGINT AS bytes,
    min(event_time) FILTER (NOT eos) AS first_at, max(event_time) FILTER (NOT eos) AS last_at, bool_or(eos) AS flushed
FROM forwarded_logs
GROUP BY job_id, job_type
