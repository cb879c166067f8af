-- uses: calls, status_events
WITH stored AS (
    FROM calls JOIN status_events USING (job_id)
    WHERE endpoint = 'status_history' AND is_report AND added_at <= read_at
    QUALIFY row_number() OVER (PARTITION BY call_id, job_type ORDER BY event_time DESC, entry_id) = 1
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY event_time, entry_id)::INT AS pos, job_id, job_type,
    status, image, cmd, message, exit_code, source, event_id, iso_time AS updated_iso
FROM stored
