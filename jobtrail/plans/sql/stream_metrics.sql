-- uses: entries, dead_letters
SELECT event_type, shard, 'stream:job-' || event_type || ':' || shard AS stream_name,
    (SELECT count(*) FROM entries e WHERE e.event_type = s.event_type AND e.shard = s.shard) AS entries,
    (SELECT count(*) FROM pending_entries p WHERE p.event_type = s.event_type AND p.shard = s.shard) AS pending,
    (SELECT count(*) FROM dead_letters d WHERE d.event_type = s.event_type) AS dead_letters
FROM (SELECT unnest(['status', 'logs']) AS event_type, range::INT AS shard FROM range(8)) s
