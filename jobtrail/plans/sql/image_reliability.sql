-- uses: workflow_submit, step_durations, status_events
WITH killed AS (
    SELECT DISTINCT job_id, true AS oom
    FROM status_events
    WHERE is_report AND job_type = 'plugin' AND (message = 'oom' OR exit_code = 137)
), images AS (
    SELECT image, count(*) AS runs, count(outcome) AS ended,
        count(*) FILTER (outcome <> 'finishedSuccessfully') AS failed, count(oom) AS out_of_memory,
        list(run_us ORDER BY run_us) FILTER (outcome = 'finishedSuccessfully' AND run_us IS NOT NULL) AS times
    FROM workflow_submit
    LEFT JOIN (FROM step_durations WHERE job_type = 'plugin') USING (job_id)
    LEFT JOIN killed USING (job_id)
    GROUP BY image
)
SELECT * EXCLUDE (times), failed / nullif(ended, 0) AS failure_rate,
    times[ceil(0.50 * len(times))::BIGINT] AS p50_us, times[ceil(0.95 * len(times))::BIGINT] AS p95_us
FROM images
