-- uses: step_visits, status_events
SELECT job_id, arg_max(step, turn) AS current_step, string_agg(step, '>' ORDER BY turn) AS path,
    max(used) AS used_reports, coalesce(max(reports), 0) - max(used) AS ignored_reports,
    arg_max(entered_at, turn) AS updated_at
FROM step_visits
LEFT JOIN (SELECT job_id, count(*) AS reports FROM status_events WHERE terminal GROUP BY job_id) USING (job_id)
GROUP BY job_id
