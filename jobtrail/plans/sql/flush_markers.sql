-- uses: log_events, workflow_events
WITH markers AS (
    SELECT job_id, job_type, max(added_at) AS set_at, set_at + INTERVAL 3600 SECOND AS expires_at
    FROM log_events
    WHERE eos AND added_at <= TIMESTAMP '2026-05-01'
    GROUP BY job_id, job_type
)
SELECT *,
    CASE
        WHEN EXISTS (
            FROM workflow_events w
            WHERE w.job_id = m.job_id AND current_step = 'completed' AND added_at <= TIMESTAMP '2026-05-01'
                AND added_at >= set_at AND added_at < expires_at
        ) THEN 'cleared'
        WHEN expires_at <= TIMESTAMP '2026-05-01' THEN 'expired'
        ELSE 'live'
    END AS state
FROM markers m
