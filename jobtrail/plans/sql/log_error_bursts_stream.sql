-- uses: rated_lines
SELECT job_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start, count(*) AS lines,
    count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'warn') AS warnings
FROM (SELECT *, unnest([0, 5]) AS back FROM rated_lines WHERE is_first)
GROUP BY ALL
HAVING errors >= 3
