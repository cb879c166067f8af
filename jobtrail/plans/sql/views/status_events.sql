-- The valid status entries, with defaults and ids filled in.
-- uses: checked_entries
SELECT event_type, entry_id, added_at, shard, data, event_time, iso_time,
    doc->>'job_id' AS job_id, doc->>'job_type' AS job_type, doc->>'status' AS status,
    doc->>'previous_status' AS previous_status, coalesce(doc->>'image', '') AS image,
    coalesce(doc->>'cmd', '') AS cmd, coalesce(doc->>'message', '') AS message,
    try_cast(doc->>'exit_code' AS INTEGER) AS exit_code, coalesce(doc->>'source', 'docker') AS source,
    coalesce(nullif(doc->>'event_id', ''),
        sha256(concat_ws(':', job_id, job_type, status, replace(iso_time, 'T', ' ')))[:24]) AS event_id,
    NOT starts_with(status, 'confirmed_') AS is_report,
    status IN ('finishedSuccessfully', 'finishedWithError', 'undefined') AS terminal,
    entry_id = min(entry_id) OVER (PARTITION BY event_id) AS is_first
FROM checked_entries
WHERE valid AND event_type = 'status'
