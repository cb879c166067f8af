-- uses: timelines
SELECT call_id, pos, phase, event_type, entry_id, event_id, event_time, coalesce(status, current_step, line) AS detail
FROM timelines
WHERE endpoint = 'all'
