-- uses: log_events
WITH lines AS (
    SELECT *, starts_with(line, ' ') OR starts_with(line, chr(9)) AS indented,
        count(*) FILTER (NOT indented) OVER (PARTITION BY job_id, job_type ORDER BY event_time, entry_id) AS block
    FROM log_events
    WHERE is_first AND NOT eos
), blocks AS (
    SELECT job_id, job_type, block, max(entry_id) FILTER (NOT indented) AS entry_id,
        max(event_time) FILTER (NOT indented) AS event_time, max(line) FILTER (NOT indented) AS head,
        starts_with(head, 'Traceback (most recent call last):') AS is_trace,
        count(*) FILTER (indented) AS body_lines, count(*) FILTER (starts_with(line, '  File ')) AS frames
    FROM lines
    GROUP BY job_id, job_type, block
)
SELECT t.entry_id, t.job_id, t.job_type, t.event_time, t.body_lines, t.frames,
    string_split(c.head, ':')[1] AS exception, c.head AS closing_line
FROM blocks t
LEFT JOIN blocks c ON c.job_id = t.job_id AND c.job_type = t.job_type AND c.block = t.block + 1 AND NOT c.is_trace
WHERE t.is_trace
