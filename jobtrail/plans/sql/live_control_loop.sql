-- uses: runtime_visits, runtime_completions, runtime_logs
SELECT job_id, CASE WHEN completed_at IS NULL THEN last_step ELSE 'completed' END AS current_step,
    coalesce(workflow_status, 'running') AS status, coalesce(completed_at, entered_at) AS updated_at, start_requests,
    4 * (completed_at IS NOT NULL)::BIGINT AS remove_requests, coalesce(lines, 0) AS lines
FROM (
    SELECT job_id, arg_max(step, turn) AS last_step, arg_max(entered_at, turn) AS entered_at,
        count(*) FILTER (step <> 'cleanup') AS start_requests
    FROM runtime_visits
    GROUP BY job_id
)
LEFT JOIN runtime_completions USING (job_id)
LEFT JOIN (SELECT job_id, count(*) AS lines FROM runtime_logs WHERE NOT eos GROUP BY job_id) USING (job_id)
