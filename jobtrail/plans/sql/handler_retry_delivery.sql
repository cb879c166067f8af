-- uses: checked_entries, status_events
WITH offered AS (
    SELECT entry_id, c.shard, event_id, valid,
        CASE
            WHEN c.data IS NULL THEN 'missing'
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT valid THEN 'off_schema'
            WHEN status = 'undefined' THEN 'LookupError: unavailable'
        END AS error
    FROM checked_entries c LEFT JOIN status_events USING (event_type, entry_id)
    ANTI JOIN pending_entries USING (event_type, entry_id)
    WHERE event_type = 'status'
)
SELECT entry_id, shard, event_id,
    CASE WHEN error IS NULL THEN 'acked' WHEN error = 'missing' THEN 'dead_letter' ELSE 'pending' END AS outcome,
    CASE WHEN NOT valid THEN 0 WHEN error IS NULL THEN 1 ELSE 3 END AS attempts, error
FROM offered
