-- uses: status_events
SELECT entry_id, shard, event_id, job_id, job_type, status, previous_status, image, cmd, message, exit_code,
    event_time, source
FROM status_events
