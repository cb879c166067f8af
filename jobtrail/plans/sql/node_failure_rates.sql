-- uses: worker_pods, pod_failures
WITH fates AS (
    SELECT arg_max(node, seq) AS node, count(reason) > 0 AS was_blocked,
        arg_max(container_statuses[1].state.terminated.exit_code, seq) <> 0 AS has_crashed
    FROM worker_pods LEFT JOIN pod_failures USING (seq)
    GROUP BY uid
)
SELECT node, count(*) AS pods, count(*) FILTER (was_blocked) AS blocked, count(*) FILTER (has_crashed) AS crashed,
    count(*) FILTER (was_blocked OR has_crashed) / count(*) AS failure_rate
FROM fates
WHERE node IS NOT NULL
GROUP BY node
