-- uses: worker_pods
SELECT name, life, seq, uid, received_at, log_owner AS container_name
FROM (
    SELECT *, 1 + (count(*) FILTER (watch_type = 'DELETED') OVER (PARTITION BY name ORDER BY seq))::INT AS life
    FROM worker_pods
)
WHERE ready
QUALIFY row_number() OVER (PARTITION BY name, life ORDER BY seq) = 1
