-- uses: all_events
SELECT event_type, entry_id, job_id, shard AS old_shard, (('0x' || md5(job_id)[:16])::UBIGINT % 12)::INT AS new_shard,
    'stream:job-' || event_type || ':' || new_shard AS stream_name,
    row_number() OVER (PARTITION BY event_type, new_shard ORDER BY entry_id) AS pos,
    shard <> (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS misrouted
FROM all_events
