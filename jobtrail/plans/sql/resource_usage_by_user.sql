-- uses: workflow_submit, step_durations
SELECT auid, date_trunc('month', started_at)::DATE AS month, count(*) AS runs,
    sum(run_us::HUGEINT * number_of_workers * cpu_limit) / 3.6e12 AS core_hours,
    sum(run_us::HUGEINT * number_of_workers * memory_limit) / 3.6e9 AS memory_mb_hours,
    sum(run_us::HUGEINT * number_of_workers * gpu_limit) / 3.6e9 AS gpu_hours
FROM workflow_submit JOIN step_durations USING (job_id)
WHERE job_type = 'plugin' AND run_us > 0
GROUP BY ALL
