-- uses: status_events
SELECT e.entry_id, e.job_id, e.job_type, e.status, e.event_time,
    min(epoch_us(c.added_at) - epoch_us(e.added_at)) AS delay_us
FROM status_events e
LEFT JOIN status_events c ON c.job_id = e.job_id AND c.job_type = e.job_type AND c.event_time = e.event_time
    AND c.status = 'confirmed_' || e.status
WHERE e.terminal AND e.is_first
GROUP BY ALL
HAVING delay_us IS NULL OR delay_us > 10000000
