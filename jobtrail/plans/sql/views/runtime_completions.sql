-- When and how each run completes, going by the reports and logs of the runtimes.
-- uses: runtime_visits, workflow_submit, runtime_reports, runtime_logs
WITH checks AS (
    SELECT *, cleanup_at + to_seconds(2 * retries) AS checked_at
    FROM (
        SELECT job_id, entered_at AS cleanup_at, unnest(range(31))::INT AS retries
        FROM runtime_visits
        WHERE step = 'cleanup'
    )
), seen AS (
    SELECT job_id, retries, checked_at, job_type, status, terminal, event_time
    FROM checks JOIN runtime_reports USING (job_id)
    WHERE arrival <= checked_at
    QUALIFY row_number() OVER (PARTITION BY job_id, retries, job_type ORDER BY event_time DESC, number) = 1
), findings AS (
    SELECT job_id, retries, map(list(job_type), list(status)) AS status_of,
        bool_or(NOT (terminal AND event_time <= checked_at - INTERVAL 10 SECOND) AND NOT EXISTS (
            FROM runtime_logs l
            WHERE l.eos AND l.job_id = s.job_id AND l.job_type = s.job_type
                AND l.arrival <= checked_at AND l.arrival > checked_at - INTERVAL 3600 SECOND
        )) AS waits
    FROM seen s
    GROUP BY job_id, retries
)
SELECT job_id, cleanup_at, checked_at AS completed_at, retries, coalesce(waits, false) AS forced,
    CASE
        WHEN status_of['plugin'] IN ('finishedSuccessfully', 'finishedWithError')
            AND status_of['delete'] = 'finishedSuccessfully'
            AND (NOT requires_copy_job OR status_of['copy'] = 'finishedSuccessfully')
            AND (NOT requires_upload_job OR status_of['upload'] = 'finishedSuccessfully') THEN status_of['plugin']
        ELSE 'failed'
    END AS workflow_status
FROM checks JOIN workflow_submit USING (job_id) LEFT JOIN findings USING (job_id, retries)
WHERE NOT forced OR retries = 30
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY retries) = 1
