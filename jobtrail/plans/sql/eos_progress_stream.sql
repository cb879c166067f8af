-- uses: log_events
SELECT job_id, job_type, container_name, count(*) FILTER (NOT eos) AS lines,
    coalesce(sum(strlen(line)) FILTER (NOT eos), 0)::BIGINT AS bytes, max(event_time) FILTER (NOT eos) AS last_line_at,
    bool_or(eos) AS eos_seen, min(added_at) FILTER (eos) AS flushed_at
FROM log_events
GROUP BY ALL
