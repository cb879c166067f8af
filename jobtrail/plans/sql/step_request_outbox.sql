-- uses: step_visits, workflow_submit
WITH entered AS (
    SELECT *, step || 'jobs' AS endpoint FROM step_visits JOIN workflow_submit USING (job_id)
)
SELECT job_id, step, endpoint, cpu_limit, memory_limit, input_dirs, output_dir FROM entered WHERE step = 'copy'
UNION ALL BY NAME
SELECT job_id, step, endpoint, cpu_limit, memory_limit, output_dir AS job_output_path FROM entered WHERE step = 'upload'
UNION ALL BY NAME
SELECT job_id, step, endpoint, cpu_limit, memory_limit FROM entered WHERE step = 'delete'
UNION ALL BY NAME
SELECT job_id, step, endpoint, cpu_limit, memory_limit, input_dirs, output_dir, image, entrypoint, args, type, auid,
    number_of_workers, gpu_limit, env
FROM entered
WHERE step = 'plugin'
