-- uses: calls, log_events
WITH seen AS (
    SELECT call_id, entry_id, job_type, event_time, line, greatest(coalesce(page_limit, 1000), 0) AS wanted,
        row_number() OVER (PARTITION BY call_id ORDER BY event_time DESC, entry_id DESC)
            - greatest(coalesce(page_offset, 0), 0) AS place
    FROM calls JOIN log_events USING (job_id)
    WHERE endpoint = 'log_history' AND NOT eos AND added_at <= read_at
)
SELECT call_id, count(entry_id) OVER (PARTITION BY call_id ORDER BY event_time, entry_id) AS pos, job_id,
    coalesce(lines, 0) AS total, entry_id, job_type, event_time, line
FROM calls
LEFT JOIN (SELECT call_id, count(*) AS lines FROM seen GROUP BY call_id) USING (call_id)
LEFT JOIN (FROM seen WHERE place BETWEEN 1 AND wanted) USING (call_id)
WHERE endpoint = 'log_history'
