-- uses: live_events
SELECT call_id, event_type, entry_id, job_id, event_id, added_at FROM live_events
