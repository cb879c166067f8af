-- uses: status_events
SELECT e.entry_id, e.job_id, e.job_type, e.status, s.status AS stored_status,
    CASE WHEN e.event_id = s.event_id THEN 'resent' WHEN e.event_time = s.event_time THEN 'tie' ELSE 'late' END
        AS reason,
    epoch_us(s.event_time) - epoch_us(e.event_time) AS behind_us, e.terminal AND NOT s.terminal AS hides_end
FROM status_events e JOIN status_events s USING (job_id, job_type)
WHERE e.is_report AND s.is_report AND s.entry_id < e.entry_id AND s.event_time >= e.event_time
QUALIFY row_number() OVER (PARTITION BY e.entry_id ORDER BY s.event_time DESC, s.entry_id) = 1
