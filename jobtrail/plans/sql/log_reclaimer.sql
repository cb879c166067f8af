-- uses: pending_rows
SELECT entry_id, shard,
    CASE
        WHEN idle_ms < 30000 THEN 'wait'
        WHEN gone THEN 'dropped'
        WHEN times_delivered >= 5 THEN 'dead_letter'
        WHEN NOT valid THEN 'discarded'
        WHEN eos THEN 'marked'
        ELSE 'indexed'
    END AS outcome,
    times_delivered + (outcome IN ('discarded', 'marked', 'indexed'))::INT AS deliveries,
    CASE WHEN outcome IN ('marked', 'indexed') THEN p.event_id END AS event_id,
    CASE WHEN outcome IN ('marked', 'indexed') THEN p.job_id END AS job_id,
    CASE WHEN outcome IN ('marked', 'indexed') THEN p.job_type END AS job_type
FROM pending_rows p
WHERE event_type = 'logs'
