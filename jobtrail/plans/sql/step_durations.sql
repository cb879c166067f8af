-- uses: status_events
SELECT job_id, job_type, min(event_time) FILTER (status = 'notStarted') AS created_at,
    min(event_time) FILTER (status = 'started') AS started_at, min(event_time) FILTER (terminal) AS ended_at,
    first(status ORDER BY event_time, entry_id) FILTER (terminal) AS outcome,
    first(exit_code ORDER BY event_time, entry_id) FILTER (terminal) AS exit_code,
    epoch_us(started_at) - epoch_us(created_at) AS queue_us, epoch_us(ended_at) - epoch_us(started_at) AS run_us
FROM status_events
WHERE is_report
GROUP BY job_id, job_type
