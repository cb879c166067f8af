-- uses: rated_lines
SELECT entry_id, job_id, job_type, severity, strftime(event_time, '%H:%M:%S.%f')[:12] AS display_time FROM rated_lines
