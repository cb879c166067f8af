-- The steps that each run enters as it follows the reports of the runtimes.
-- uses: runtime_reports, workflow_submit, step_routes
WITH RECURSIVE visits (job_id, turn, step, entered_at, last_used) AS (
    SELECT job_id, 1, current_step, created_at, 0::BIGINT FROM workflow_submit
    UNION ALL
    SELECT v.job_id, v.turn + 1,
        CASE coalesce(r.instant, e.status) WHEN 'finishedSuccessfully' THEN r.on_success ELSE r.on_failure END,
        coalesce(e.arrival, v.entered_at), coalesce(e.number, v.last_used)
    FROM visits v
    JOIN step_routes r USING (job_id, step)
    LEFT JOIN runtime_reports e ON e.job_id = v.job_id AND e.job_type = v.step AND r.instant IS NULL
        AND e.terminal AND e.arrival >= r.created_at AND e.number > v.last_used
    WHERE coalesce(r.instant, e.status) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.job_id ORDER BY e.number) = 1
)
FROM visits
