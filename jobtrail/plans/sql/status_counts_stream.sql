-- uses: status_events
SELECT date_trunc('hour', event_time) AS window_start, source, job_type, status, count(*) AS events,
    count(*) FILTER (exit_code <> 0) AS nonzero_exits
FROM status_events
WHERE is_first AND is_report
GROUP BY ALL
