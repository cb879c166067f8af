-- The steps that each run enters as it follows the status stream.
-- uses: workflow_submit, step_routes, status_events
WITH RECURSIVE visits (job_id, turn, step, entered_at, last_used, used) AS (
    SELECT job_id, 1, current_step, created_at, NULL::BIGINT, 0 FROM workflow_submit
    UNION ALL
    SELECT v.job_id, v.turn + 1,
        CASE coalesce(r.instant, e.status) WHEN 'finishedSuccessfully' THEN r.on_success ELSE r.on_failure END,
        coalesce(e.added_at, v.entered_at), coalesce(e.entry_id, v.last_used), v.used + (e.entry_id IS NOT NULL)::INT
    FROM visits v
    JOIN step_routes r USING (job_id, step)
    LEFT JOIN status_events e ON e.job_id = v.job_id AND e.job_type = v.step AND e.terminal AND r.instant IS NULL
        AND e.added_at >= r.created_at AND coalesce(e.entry_id > v.last_used, true)
    WHERE coalesce(r.instant, e.status) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.job_id ORDER BY e.entry_id) = 1
)
FROM visits
