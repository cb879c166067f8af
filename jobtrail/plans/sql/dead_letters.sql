-- uses: checked_entries
SELECT event_type, entry_id, 'stream:job-' || event_type || ':' || e.shard AS origin_stream,
    CASE
        WHEN event_type = 'status' AND e.data IS NULL THEN 'missing data field'
        WHEN times_delivered >= 5 AND idle_ms >= 30000 THEN 'max_deliveries_exceeded'
    END AS reason,
    coalesce(e.data, '') AS data, valid AS replayable, TIMESTAMP '2026-05-01' AS dead_at
FROM checked_entries e LEFT JOIN pending_entries USING (event_type, entry_id)
WHERE event_type IN ('status', 'logs') AND reason IS NOT NULL
