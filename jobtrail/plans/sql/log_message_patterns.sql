-- uses: log_events
SELECT job_type,
    coalesce(array_to_string(
        [CASE WHEN regexp_matches(w, '[0-9/]') THEN '<*>' ELSE w END FOR w IN regexp_extract_all(line, '[^ \t]+')], ' '
    ), '') AS pattern,
    count(*) AS lines, count(DISTINCT job_id) AS jobs, min(event_time) AS first_at, max(event_time) AS last_at,
    first(line ORDER BY event_time, entry_id) AS example
FROM log_events
WHERE is_first AND NOT eos
GROUP BY job_type, pattern
