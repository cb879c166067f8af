-- uses: entries
WITH caps (setting, event_type, cap) AS (
    VALUES ('default', 'status', 1000000::BIGINT), ('default', 'logs', 5000000), ('default', 'workflow', 100000),
        ('tight', 'status', 200), ('tight', 'logs', 200), ('tight', 'workflow', 200)
)
SELECT setting, event_type, shard, cap, count(*) AS entries, count(*) FILTER (age <= cap) AS kept,
    min(entry_id) FILTER (age <= cap) AS oldest_kept, max(entry_id) AS newest_kept
FROM (SELECT *, row_number() OVER (PARTITION BY event_type, shard ORDER BY entry_id DESC) AS age FROM entries)
JOIN caps USING (event_type)
GROUP BY setting, event_type, shard, cap
