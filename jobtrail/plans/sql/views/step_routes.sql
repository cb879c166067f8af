-- For each run and step, the control plane's answer and where success and failure lead.
-- uses: workflow_submit
WITH answers AS (
    FROM schedule_responses QUALIFY row_number() OVER (PARTITION BY job_id, step ORDER BY attempt) = 1
)
SELECT job_id, step, created_at, error,
    CASE
        WHEN error IS NOT NULL THEN 'finishedWithError'
        WHEN compute_status IN ('finishedSuccessfully', 'finishedWithError', 'undefined') THEN compute_status
    END AS instant,
    CASE
        WHEN step = 'copy' THEN 'plugin'
        WHEN step = 'plugin' AND requires_upload_job THEN 'upload'
        WHEN step = 'delete' THEN 'cleanup'
        ELSE 'delete'
    END AS on_success,
    CASE step WHEN 'delete' THEN 'cleanup' ELSE 'delete' END AS on_failure
FROM (SELECT *, unnest(['copy', 'plugin', 'upload', 'delete']) AS step FROM workflow_submit)
LEFT JOIN answers USING (job_id, step)
