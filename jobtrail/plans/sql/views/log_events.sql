-- The valid log entries, with defaults and ids filled in.
-- uses: checked_entries
SELECT event_type, entry_id, added_at, shard, data, event_time, iso_time,
    doc->>'job_id' AS job_id, doc->>'job_type' AS job_type, coalesce(doc->>'container_name', '') AS container_name,
    coalesce(doc->>'line', '') AS line, coalesce(doc->>'stream', 'stdout') AS stream,
    coalesce(doc->>'eos', 'false') = 'true' AS eos,
    coalesce(nullif(doc->>'event_id', ''),
        sha256(concat_ws(':', job_id, job_type, container_name, stream, replace(iso_time, 'T', ' '), line))[:24]
    ) AS event_id,
    entry_id = min(entry_id) OVER (PARTITION BY event_id) AS is_first
FROM checked_entries
WHERE valid AND event_type = 'logs'
