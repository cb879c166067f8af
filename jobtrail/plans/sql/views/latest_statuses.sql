-- Each step's newest report; the first to arrive wins a tie.
-- uses: status_events
FROM status_events
WHERE is_report
QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY event_time DESC, entry_id) = 1
