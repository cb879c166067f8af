-- uses: docker_snapshots
SELECT container_id, container_name, job_id, job_type, name_type, label_type,
    coalesce(label_type <> name_type, false) AS conflict
FROM docker_snapshots
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY seq) = 1
