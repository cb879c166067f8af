SELECT event_type, entry_id, shard, row_number() OVER (PARTITION BY event_type, shard ORDER BY entry_id)::INT AS pos,
    consumer, CASE WHEN times_delivered >= 5 THEN 'dead_letter' ELSE 'redeliver' END AS action,
    count(*) OVER (PARTITION BY event_type, shard) AS backlog
FROM pending_entries
WHERE idle_ms >= 30000
QUALIFY pos <= 50
