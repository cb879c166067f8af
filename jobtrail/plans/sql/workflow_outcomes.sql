-- uses: workflow_submit, latest_statuses
SELECT job_id, max(s.status) FILTER (job_type = 'copy') AS copy_status,
    max(s.status) FILTER (job_type = 'plugin') AS plugin_status,
    max(s.status) FILTER (job_type = 'upload') AS upload_status,
    max(s.status) FILTER (job_type = 'delete') AS delete_status,
    CASE
        WHEN plugin_status IN ('finishedSuccessfully', 'finishedWithError') AND delete_status = 'finishedSuccessfully'
            AND (NOT requires_copy_job OR copy_status = 'finishedSuccessfully')
            AND (NOT requires_upload_job OR upload_status = 'finishedSuccessfully') THEN plugin_status
        ELSE 'failed'
    END AS outcome
FROM workflow_submit LEFT JOIN latest_statuses s USING (job_id)
GROUP BY job_id, requires_copy_job, requires_upload_job
