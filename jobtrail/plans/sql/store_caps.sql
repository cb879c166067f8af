-- uses: entries, dead_letters
WITH stored AS (
    SELECT 'stream:job-' || event_type || ':' || e.shard AS stream_name, entry_id, consumer IS NOT NULL AS pending,
        CASE event_type WHEN 'status' THEN 1000000 WHEN 'logs' THEN 5000000 ELSE 100000 END AS default_cap
    FROM entries e LEFT JOIN pending_entries USING (event_type, entry_id)
    UNION ALL SELECT 'stream:job-' || event_type || '-dlq', entry_id, false, 100000 FROM dead_letters
), aged AS (
    SELECT *, unnest(['default', 'tight']) AS setting, unnest([default_cap, 200])::BIGINT AS cap,
        row_number() OVER (PARTITION BY stream_name ORDER BY entry_id DESC) AS age
    FROM stored
)
SELECT setting, stream_name, cap, count(*) AS entries, count(*) FILTER (age <= cap) AS kept,
    min(entry_id) FILTER (age <= cap) AS oldest_kept, count(*) FILTER (age > cap AND pending) AS orphaned
FROM aged
GROUP BY setting, stream_name, cap
