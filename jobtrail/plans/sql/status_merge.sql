-- uses: status_events
WITH sides AS (
    SELECT *, added_at >= TIMESTAMP '2026-04-30 23:59:00' AS is_new
    FROM status_events
    WHERE is_report
    QUALIFY row_number() OVER (PARTITION BY job_id, job_type, is_new ORDER BY event_time DESC, entry_id) = 1
)
SELECT job_id, job_type, status, exit_code, event_id, event_time AS updated_at,
    CASE count(*) OVER step
        WHEN 1 THEN CASE WHEN is_new THEN 'inserted' ELSE 'untouched' END
        ELSE CASE WHEN is_new THEN 'updated' ELSE 'stale' END
    END AS change,
    max(status) FILTER (NOT is_new) OVER step AS old_status
FROM sides
WINDOW step AS (PARTITION BY job_id, job_type)
QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY event_time DESC, is_new) = 1
