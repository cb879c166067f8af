-- uses: status_events, log_events
WITH steps AS (
    SELECT job_id, job_type, status, terminal, epoch_us(TIMESTAMP '2026-05-01') - epoch_us(event_time) AS age_us,
        EXISTS (
            FROM log_events l
            WHERE l.eos AND l.job_id = s.job_id AND l.job_type = s.job_type
                AND l.added_at > TIMESTAMP '2026-04-30 23:00:00' AND l.added_at <= TIMESTAMP '2026-05-01'
        ) AS marked
    FROM status_events s
    WHERE is_report AND added_at <= TIMESTAMP '2026-05-01'
    QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY event_time DESC, entry_id) = 1
)
SELECT * EXCLUDE (terminal), NOT (marked OR (terminal AND age_us >= 10000000)) AS waiting,
    NOT bool_or(waiting) OVER (PARTITION BY job_id) AS job_ready
FROM steps
