-- uses: checked_requests
SELECT job_id, request_id, received_at AS created_at,
    CASE WHEN NOT r.requires_copy_job THEN 'plugin' ELSE 'copy' END AS current_step, 'running' AS status,
    coalesce(r.requires_copy_job, true) AS requires_copy_job,
    coalesce(r.requires_upload_job, true) AS requires_upload_job,
    doc->>'image' AS image, doc->>'$.entrypoint[*]' AS entrypoint, coalesce(doc->>'type', 'ds') AS type,
    coalesce(doc->>'input_dirs', '') AS input_dirs, coalesce(doc->>'output_dir', '') AS output_dir,
    doc->>'$.args[*]' AS args, coalesce(doc->>'cpu_limit', '1000')::INT AS cpu_limit,
    coalesce(doc->>'memory_limit', '300')::INT AS memory_limit, coalesce(doc->>'gpu_limit', '0')::INT AS gpu_limit,
    coalesce(doc->>'number_of_workers', '1')::INT AS number_of_workers, doc->>'$.env[*]' AS env,
    coalesce(doc->>'auid', 'cube') AS auid
FROM checked_requests r
WHERE bad_fields = ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY request_id) = 1
