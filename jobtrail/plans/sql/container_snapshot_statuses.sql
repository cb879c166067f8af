-- uses: docker_snapshots
SELECT seq, container_id, job_id, job_type, status, image, cmd, message, exit_code, iso_time, event_id
FROM docker_snapshots
