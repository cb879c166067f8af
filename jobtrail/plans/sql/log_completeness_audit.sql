-- uses: latest_statuses, log_events
WITH logs AS (
    SELECT job_id, job_type, count(*) FILTER (NOT eos) AS all_lines,
        count(*) FILTER (NOT eos AND entry_id > first_eos) AS after_eos, bool_or(eos) AS closed
    FROM (
        SELECT *, min(entry_id) FILTER (eos) OVER (PARTITION BY job_id, job_type) AS first_eos
        FROM log_events
        WHERE is_first
    )
    GROUP BY job_id, job_type
)
SELECT job_id, job_type, status, coalesce(all_lines, 0) AS lines, coalesce(after_eos, 0) AS late_lines,
    CASE
        WHEN status IS NULL THEN 'no_status'
        WHEN closed IS NULL THEN 'no_logs'
        WHEN after_eos > 0 THEN 'late_lines'
        WHEN closed THEN 'complete'
        WHEN terminal THEN 'missing_eos'
        ELSE 'open'
    END AS verdict
FROM latest_statuses FULL JOIN logs USING (job_id, job_type)
