-- uses: ancestors, step_durations, workflow_submit
WITH chains AS (
    SELECT a.job_id, arg_max(ancestor, distance) AS root_job_id, sum(greatest(run_us, 0)) AS chain_us,
        sum(greatest(run_us, 0)) FILTER (distance = 0) AS own_us
    FROM ancestors a LEFT JOIN step_durations d ON d.job_id = a.ancestor AND d.job_type = 'plugin'
    GROUP BY a.job_id
)
SELECT root_job_id, count(*) AS jobs, sum(own_us)::BIGINT AS total_us, max(chain_us)::BIGINT AS critical_us,
    first(job_id ORDER BY chain_us DESC, request_id) AS last_job_id
FROM chains JOIN workflow_submit USING (job_id)
GROUP BY root_job_id
