-- uses: k8s_job_statuses, worker_pods
WITH versions AS (
    SELECT name AS pod_name, seq AS since, lead(seq) OVER (PARTITION BY name ORDER BY seq) AS until, watch_type,
        labels['job-name'] AS job_name,
        [c.state.terminated.exit_code FOR c IN container_statuses IF c.state.terminated.exit_code IS NOT NULL][1]
            AS exit_code
    FROM worker_pods
)
SELECT seq, name, pod_name, exit_code
FROM k8s_job_statuses
LEFT JOIN (FROM versions WHERE watch_type <> 'DELETED' AND exit_code IS NOT NULL)
    ON job_name = name AND since < seq AND coalesce(until, 9223372036854775807) >= seq
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY pod_name) = 1
