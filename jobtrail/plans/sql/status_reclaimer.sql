-- uses: pending_rows
SELECT entry_id, shard,
    CASE
        WHEN idle_ms < 30000 THEN 'wait'
        WHEN gone THEN 'dropped'
        WHEN times_delivered >= 5 THEN 'dead_letter'
        WHEN valid THEN 'acked'
        ELSE 'retry'
    END AS outcome,
    times_delivered + (outcome IN ('acked', 'retry'))::INT AS deliveries, outcome IN ('wait', 'retry') AS still_pending,
    CASE outcome WHEN 'acked' THEN p.event_id END AS event_id
FROM pending_rows p
WHERE event_type = 'status'
