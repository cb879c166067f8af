-- uses: log_events
SELECT entry_id, event_id, job_id, job_type, container_name, stream, line, event_time, event_time::DATE AS log_date
FROM log_events
WHERE NOT eos
