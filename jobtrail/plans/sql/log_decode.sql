-- uses: log_events
SELECT entry_id, shard, event_id, job_id, job_type, container_name, line, stream, eos, event_time, added_at
FROM log_events
