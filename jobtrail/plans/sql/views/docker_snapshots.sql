-- The snapshots of worker containers, each with its job, step, status and time.
WITH named AS (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS arrival, cause, container_id, state,
        ltrim(coalesce(name, ''), '/') AS container_name,
        coalesce(nullif(config.labels['org.example.job_type'], ''), config.labels['example.org/job-type']) AS label,
        coalesce(config.image, '') AS image, coalesce(array_to_string(config.cmd, ' '), '') AS cmd,
        CASE state.finished_at WHEN '0001-01-01T00:00:00Z' THEN state.started_at ELSE state.finished_at END AS stated,
        CASE WHEN regexp_full_match(stated,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(regexp_replace(stated, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
        END AS stated_time
    FROM container_inspects
    WHERE config.labels['org.example.role'] = 'worker'
)
SELECT seq, arrival, cause, container_id, container_name, image, cmd,
    regexp_replace(container_name, '-(copy|upload|delete)$', '') AS job_id,
    coalesce(nullif(regexp_extract(container_name, '-(copy|upload|delete)$', 1), ''), 'plugin') AS name_type,
    CASE WHEN label IN ('copy', 'plugin', 'upload', 'delete') THEN label END AS label_type,
    coalesce(label_type, name_type) AS job_type,
    CASE
        WHEN state.running OR state.paused THEN 'started'
        WHEN state.status = 'created' THEN 'notStarted'
        WHEN state.oom_killed OR state.dead THEN 'finishedWithError'
        WHEN state.status = 'exited' AND state.exit_code = 0 THEN 'finishedSuccessfully'
        WHEN state.status = 'exited' THEN 'finishedWithError'
        ELSE 'undefined'
    END AS status,
    coalesce(state.status, '') AS message, state.exit_code AS exit_code,
    coalesce(stated_time, arrival) AS event_time,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time,
    sha256(concat_ws(':', job_id, job_type, status, replace(iso_time, 'T', ' ')))[:24] AS event_id
FROM named
