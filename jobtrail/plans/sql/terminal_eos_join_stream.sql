-- uses: status_events, log_events
SELECT s.entry_id, s.job_id, s.job_type, s.status, s.event_time AS ended_at, l.entry_id AS eos_entry_id,
    epoch_us(l.event_time) - epoch_us(s.event_time) AS drain_us
FROM status_events s
LEFT JOIN (FROM log_events WHERE is_first AND eos) l ON l.job_id = s.job_id AND l.job_type = s.job_type
    AND l.event_time BETWEEN s.event_time - INTERVAL 60 SECOND AND s.event_time + INTERVAL 60 SECOND
WHERE s.is_first AND s.terminal
QUALIFY row_number() OVER (PARTITION BY s.entry_id ORDER BY l.event_time, l.entry_id) = 1
