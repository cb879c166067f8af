-- uses: log_consumer
SELECT log_date, count(*) FILTER (kept) AS kept_lines, count(*) FILTER (NOT kept) AS removed_lines,
    coalesce(sum(strlen(line)) FILTER (NOT kept), 0)::BIGINT AS removed_bytes
FROM (SELECT *, event_time >= TIMESTAMP '2026-05-01 12:00:00' - INTERVAL 90 DAY AS kept FROM log_consumer)
GROUP BY log_date
