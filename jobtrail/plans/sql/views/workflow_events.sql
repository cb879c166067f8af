-- The valid workflow entries, with ids filled in.
-- uses: checked_entries
SELECT event_type, entry_id, added_at, shard, data, event_time, iso_time,
    doc->>'job_id' AS job_id, doc->>'current_step' AS current_step,
    doc->>'current_step_status' AS current_step_status, doc->>'workflow_status' AS workflow_status,
    doc->>'error' AS error,
    coalesce(nullif(doc->>'event_id', ''),
        sha256(concat_ws('|', job_id, current_step, current_step_status, workflow_status, coalesce(error, '')))[:24]
    ) AS event_id,
    entry_id = min(entry_id) OVER (PARTITION BY event_id) AS is_first
FROM checked_entries
WHERE valid AND event_type = 'workflow'
