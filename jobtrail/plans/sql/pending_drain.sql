-- uses: pending_rows
WITH RECURSIVE passes (event_type, entry_id, fate, round_no, deliveries) AS (
    SELECT event_type, entry_id, NULL::VARCHAR, 0, times_delivered FROM pending_rows
    UNION ALL
    SELECT event_type, entry_id,
        CASE
            WHEN gone THEN 'dropped'
            WHEN deliveries >= 5 THEN 'dead_letter'
            WHEN valid THEN 'acked'
            WHEN event_type = 'logs' THEN 'discarded'
        END,
        round_no + 1, deliveries + (NOT gone AND deliveries < 5)::INT
    FROM passes JOIN pending_rows USING (event_type, entry_id)
    WHERE fate IS NULL
)
FROM passes WHERE fate IS NOT NULL
