-- uses: docker_emissions, k8s_emissions
SELECT source, job_id, job_type, status, image, cmd, message, exit_code, event_id, iso_time AS updated_iso,
    count(*) OVER (PARTITION BY source, job_id, job_type) AS events
FROM (FROM docker_emissions UNION ALL FROM k8s_emissions)
QUALIFY row_number() OVER (PARTITION BY source, job_id, job_type ORDER BY event_time DESC, seq, feed) = 1
