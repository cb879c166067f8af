-- uses: latest_statuses
SELECT job_id, job_type, status, image, cmd, message, exit_code, source, event_id, event_time AS updated_at
FROM latest_statuses
