-- uses: latest_statuses, log_events
WITH tails AS (
    FROM log_events
    WHERE is_first AND NOT eos
    QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY event_time DESC, entry_id DESC) <= 20
)
SELECT job_id, job_type,
    count(t.entry_id) OVER (PARTITION BY job_id, job_type ORDER BY t.event_time, t.entry_id)::INT AS pos,
    status, exit_code, t.entry_id, t.event_time, line
FROM latest_statuses LEFT JOIN tails t USING (job_id, job_type)
WHERE status IN ('finishedWithError', 'undefined')
