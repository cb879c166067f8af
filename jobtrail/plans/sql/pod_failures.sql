-- uses: worker_pods
WITH suspects AS (
    SELECT *, coalesce(job_owners[1], '') AS job_name,
        [c FOR c IN containers IF c.state.waiting.reason IN (
            'ImagePullBackOff', 'ErrImagePull', 'InvalidImageName', 'CreateContainerConfigError', 'CreateContainerError'
        )][1] AS blocked
    FROM worker_pods
    WHERE watch_type IN ('ADDED', 'MODIFIED') AND len(job_owners) > 0
)
SELECT seq, job_name, regexp_replace(job_name, '-(copy|upload|delete)$', '') AS job_id,
    coalesce(label_type, nullif(regexp_extract(job_name, '-(copy|upload|delete)$', 1), ''), 'plugin') AS job_type,
    blocked.state.waiting.reason AS reason,
    reason || ': ' || coalesce(nullif(blocked.state.waiting.message, ''), 'pod ' || reason) AS message,
    coalesce(blocked.image, '') AS image,
    [c.state.terminated.exit_code FOR c IN containers IF c.state.terminated.exit_code IS NOT NULL][1] AS exit_code
FROM suspects
WHERE blocked IS NOT NULL
