-- uses: live_events
SELECT call_id, (place - dropped)::INT AS pos, event_type, entry_id, event_id, dropped
FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY added_at, event_type, entry_id) AS place,
        greatest(count(*) OVER (PARTITION BY call_id) - 1000, 0) AS dropped
    FROM live_events
)
WHERE place > dropped
