-- uses: handler_retry_delivery, checked_entries, status_events
WITH ledger AS (
    SELECT entry_id, shard, 'earlier' AS origin, times_delivered FROM pending_entries WHERE event_type = 'status'
    UNION ALL SELECT entry_id, shard, 'consumer', 1 FROM handler_retry_delivery WHERE outcome = 'pending'
)
SELECT l.entry_id, l.shard, origin, fate, (deliveries - times_delivered + (fate <> 'acked')::INT)::INT AS sweep_no,
    deliveries,
    CASE
        WHEN deliveries > times_delivered AND NOT valid THEN 'invalid'
        WHEN deliveries - times_delivered > 1 THEN 'unavailable'
    END AS last_error
FROM ledger l
LEFT JOIN checked_entries c ON c.event_type = 'status' AND c.entry_id = l.entry_id
LEFT JOIN status_events e ON e.entry_id = l.entry_id, LATERAL (
    SELECT CASE WHEN c.entry_id IS NULL THEN 'dropped' WHEN times_delivered >= 5 OR NOT valid THEN 'dead_letter'
            ELSE 'acked' END AS fate,
        CASE WHEN c.entry_id IS NULL OR times_delivered >= 5 THEN times_delivered WHEN NOT valid THEN 5
            WHEN status = 'undefined' THEN greatest(times_delivered + 1, 3) ELSE times_delivered + 1 END AS deliveries
)
