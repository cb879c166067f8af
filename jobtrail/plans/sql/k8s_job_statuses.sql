WITH sightings AS (
    SELECT seq, name, status AS state, template.containers[1] AS container,
        make_timestamp(epoch_us(coalesce(status.completion_time, status.start_time, created_at, received_at))) AS moment,
        coalesce(
            nullif(coalesce(template.labels['org.example.job_type'], labels['org.example.job_type']), ''),
            template.labels['example.org/job-type'], labels['example.org/job-type']) AS label
    FROM k8s_job_events
    WHERE namespace = 'default' AND labels['example.org/role'] = 'worker'
        AND watch_type IN ('LISTED', 'ADDED', 'MODIFIED')
)
SELECT seq, name, regexp_replace(name, '-(copy|upload|delete)$', '') AS job_id,
    CASE
        WHEN label IN ('copy', 'plugin', 'upload', 'delete') THEN label
        ELSE coalesce(nullif(regexp_extract(name, '-(copy|upload|delete)$', 1), ''), 'plugin')
    END AS job_type,
    CASE
        WHEN len([c FOR c IN state.conditions IF c.type = 'Failed' AND c.status = 'True']) > 0 THEN 'finishedWithError'
        WHEN state.completion_time IS NOT NULL AND state.succeeded <> 0 THEN 'finishedSuccessfully'
        WHEN state.active <> 0 THEN 'started'
        WHEN state.active IS NULL AND state.succeeded IS NULL AND state.failed IS NULL THEN 'started'
        ELSE 'undefined'
    END AS status,
    coalesce(container.image, '') AS image, coalesce(array_to_string(container.command, ' '), '') AS cmd,
    moment AS event_time,
    sha256(concat_ws(':', job_id, job_type, status,
        replace(strftime(moment, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')))[:24] AS event_id
FROM sightings
