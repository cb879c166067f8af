-- uses: dead_letters, all_events
WITH turns AS (
    SELECT e.*, max(event_time) OVER (
        PARTITION BY job_id, job_type, is_report ORDER BY reason IS NOT NULL, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stored_time
    FROM all_events e LEFT JOIN dead_letters USING (event_type, entry_id)
)
SELECT event_type, entry_id,
    CASE
        WHEN NOT replayable THEN 'kept'
        WHEN eos THEN 'marked'
        WHEN event_type = 'logs' THEN 'indexed'
        WHEN NOT is_report THEN 'ignored'
        WHEN stored_time IS NULL THEN 'inserted'
        WHEN event_time > stored_time THEN 'updated'
        ELSE 'stale'
    END AS effect, event_id, job_id, job_type, (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS shard
FROM dead_letters LEFT JOIN turns USING (event_type, entry_id)
