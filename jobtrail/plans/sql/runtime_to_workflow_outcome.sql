-- uses: runtime_reports, runtime_visits, workflow_submit
WITH routes AS (
    SELECT job_id, string_agg(step, '>' ORDER BY turn) AS path, arg_max(step, turn) AS last_step
    FROM runtime_visits
    GROUP BY job_id
), statuses AS (
    SELECT job_id, map(list(job_type), list(status)) AS status_of
    FROM (
        FROM runtime_reports
        QUALIFY row_number() OVER (PARTITION BY job_id, job_type ORDER BY event_time DESC, number) = 1
    )
    GROUP BY job_id
)
SELECT job_id, path, CASE last_step WHEN 'cleanup' THEN 'completed' ELSE last_step END AS current_step,
    CASE
        WHEN last_step <> 'cleanup' THEN 'running'
        WHEN status_of['plugin'] IN ('finishedSuccessfully', 'finishedWithError')
            AND status_of['delete'] = 'finishedSuccessfully'
            AND (NOT requires_copy_job OR status_of['copy'] = 'finishedSuccessfully')
            AND (NOT requires_upload_job OR status_of['upload'] = 'finishedSuccessfully') THEN status_of['plugin']
        ELSE 'failed'
    END AS status
FROM routes JOIN statuses USING (job_id) JOIN workflow_submit USING (job_id)
