-- uses: workflow_submit, step_routes
WITH RECURSIVE visits (job_id, pos, step) AS (
    SELECT job_id, 1, current_step FROM workflow_submit
    UNION ALL
    SELECT job_id, pos + 1, CASE instant WHEN 'finishedSuccessfully' THEN on_success ELSE on_failure END
    FROM visits JOIN step_routes USING (job_id, step)
    WHERE instant IS NOT NULL
)
SELECT job_id, pos, request_id, step, step || 'jobs' AS endpoint,
    CASE WHEN r.error IS NOT NULL THEN 'failed' ELSE coalesce(instant, 'scheduled') END AS result,
    nullif(r.error, '') AS error, last_step AS current_step
FROM (SELECT *, arg_max(step, pos) OVER (PARTITION BY job_id) AS last_step FROM visits)
JOIN step_routes r USING (job_id, step) JOIN workflow_submit USING (job_id)
