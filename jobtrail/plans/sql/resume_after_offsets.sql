-- uses: entries, all_events
SELECT event_type, entry_id, e.shard,
    max(entry_id) FILTER (e.added_at < TIMESTAMP '2026-04-01') OVER (PARTITION BY event_type, e.shard) AS start_after,
    event_id, job_id
FROM entries e LEFT JOIN all_events USING (event_type, entry_id)
QUALIFY start_after IS NULL OR entry_id > start_after
