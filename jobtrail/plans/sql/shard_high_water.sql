-- uses: entries
SELECT event_type, shard, coalesce(max(entry_id), 0) AS high_water, oldest_pending,
    count(*) FILTER (entry_id >= oldest_pending) AS behind
FROM (SELECT unnest(['status', 'logs', 'workflow']) AS event_type, range::INT AS shard FROM range(8))
LEFT JOIN (SELECT event_type, shard, min(entry_id) AS oldest_pending FROM pending_entries GROUP BY ALL)
    USING (event_type, shard)
LEFT JOIN entries USING (event_type, shard)
GROUP BY event_type, shard, oldest_pending
