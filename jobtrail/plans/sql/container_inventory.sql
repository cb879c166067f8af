-- uses: docker_changes, k8s_job_statuses
WITH jobs AS (
    FROM k8s_job_events WHERE namespace = 'default' AND labels['example.org/role'] = 'worker'
), present AS (
    SELECT 'docker' AS source, container_id AS container, seq, job_id, job_type, status, epoch_us(arrival) AS seen_us
    FROM docker_changes
    WHERE container_id NOT IN (SELECT container_id FROM docker_changes WHERE cause = 'destroy')
    UNION ALL
    SELECT 'kubernetes', name, seq, job_id, job_type, s.status, epoch_us(received_at)
    FROM k8s_job_statuses s JOIN jobs USING (seq, name)
    WHERE name NOT IN (
        SELECT name FROM jobs WHERE watch_type IN ('ADDED', 'LISTED', 'DELETED')
        GROUP BY name HAVING arg_max(watch_type, seq) = 'DELETED'
    )
), latest AS (
    SELECT source, container, job_id, job_type, status, epoch_us(TIMESTAMP '2026-05-01') - seen_us AS idle_us
    FROM present
    QUALIFY row_number() OVER (PARTITION BY source, container ORDER BY seq DESC) = 1
)
SELECT *,
    bool_and(status NOT IN ('notStarted', 'started') AND idle_us > 3600e6) OVER (PARTITION BY source, job_id) AS leaked
FROM latest
