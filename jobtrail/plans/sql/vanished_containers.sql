-- uses: docker_changes
SELECT seq, container_id, container_name,
    CASE earlier WHEN 'create' THEN 'notStarted' WHEN 'start' THEN 'started' END AS last_status,
    event_time AS destroyed_at
FROM (SELECT *, lag(cause, 1, '') OVER (PARTITION BY container_id ORDER BY seq) AS earlier FROM docker_changes)
WHERE cause = 'destroy' AND earlier NOT IN ('die', 'kill', 'oom')
