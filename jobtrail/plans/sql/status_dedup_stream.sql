-- uses: status_events
SELECT event_id, entry_id, job_id, job_type, status, message, event_time FROM status_events WHERE is_first
