-- uses: runtime_reports, runtime_logs, runtime_visits, runtime_completions, step_routes
WITH transitions AS (
    SELECT job_id, 2 * turn AS number, step, 'started|running|' AS facts, entered_at FROM runtime_visits
    UNION ALL
    SELECT job_id, 2 * turn + 1, step, 'finishedWithError|running|' || error, entered_at
    FROM runtime_visits JOIN step_routes USING (job_id, step)
    WHERE error IS NOT NULL
    UNION ALL
    SELECT job_id, 99, 'completed', 'finishedSuccessfully|' || workflow_status || '|', completed_at
    FROM runtime_completions
), events AS (
    SELECT 'status' AS event_type, 1 AS section, 2 * number AS number, arrival, job_id, job_type, event_id, event_time,
        status AS detail
    FROM runtime_reports
    UNION ALL
    SELECT 'status', NULL, 2 * number + 1, arrival, job_id, job_type,
        sha256(concat_ws(':', job_id, job_type, 'confirmed_' || status, replace(iso_time, 'T', ' ')))[:24], event_time,
        'confirmed_' || status
    FROM runtime_reports
    WHERE terminal
    UNION ALL
    SELECT 'workflow', 2, number, entered_at, job_id, NULL, sha256(concat_ws('|', job_id, step, facts))[:24],
        entered_at, step
    FROM transitions
    UNION ALL
    SELECT 'logs', CASE WHEN NOT eos THEN 3 END, number, arrival, job_id, job_type, event_id, event_time, line
    FROM runtime_logs
), offered AS (
    SELECT request_id, e.*, epoch_us(arrival) - epoch_us(received_at) AS delay_us
    FROM workflow_requests JOIN events e USING (job_id)
), sent AS (
    SELECT *, event_time AS moment FROM offered WHERE section = 1 AND delay_us <= 32e6
    QUALIFY row_number() OVER (PARTITION BY request_id, job_type ORDER BY event_time DESC, number) = 1
    UNION ALL
    SELECT *, NULL FROM offered WHERE section = 2 AND delay_us <= 32e6
    UNION ALL
    SELECT *, event_time FROM offered WHERE section = 3 AND delay_us <= 32e6
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, number DESC) <= 5000
    UNION ALL
    SELECT * REPLACE (4 AS section), arrival FROM offered WHERE job_id <> '' AND delay_us > 30e6
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY section, moment, event_type, number) AS pos,
    job_id, CASE section WHEN 4 THEN 'live' ELSE 'replay' END AS phase, event_type, event_id,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time, detail
FROM (
    FROM sent
    QUALIFY section < 4
        OR row_number() OVER (PARTITION BY request_id, event_id ORDER BY section, moment, event_type, number) = 1
)
