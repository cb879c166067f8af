-- The lifecycle actions of worker containers, each with its job, step, status and time.
-- uses: docker_snapshots
WITH launches AS (
    SELECT container_id, arg_min(image, seq) AS first_image, arg_min(cmd, seq) AS first_cmd
    FROM docker_snapshots
    GROUP BY container_id
)
SELECT seq, make_timestamp(epoch_us(received_at)) AS arrival, action AS cause, e.container_id,
    coalesce(attributes['name'], '') AS container_name,
    regexp_replace(container_name, '-(copy|upload|delete)$', '') AS job_id,
    CASE
        WHEN attributes['org.example.job_type'] IN ('copy', 'plugin', 'upload', 'delete')
            THEN attributes['org.example.job_type']
        ELSE coalesce(nullif(regexp_extract(container_name, '-(copy|upload|delete)$', 1), ''), 'plugin')
    END AS job_type,
    CASE WHEN action = 'die'
        THEN coalesce(try_cast(regexp_extract(attributes['exitCode'], '^\s*([+-]?\d+)\s*$', 1) AS INTEGER), -1)
    END AS exit_code,
    CASE
        WHEN action = 'create' THEN 'notStarted'
        WHEN action = 'start' THEN 'started'
        WHEN action = 'destroy' THEN 'undefined'
        WHEN exit_code = 0 THEN 'finishedSuccessfully'
        ELSE 'finishedWithError'
    END AS status,
    coalesce(nullif(attributes['image'], ''), first_image, '') AS image, coalesce(first_cmd, '') AS cmd,
    action AS message,
    CASE WHEN time_nano <> 0 THEN make_timestamp(time_nano // 1000) ELSE arrival END AS event_time,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time,
    sha256(concat_ws(':', job_id, job_type, status, replace(iso_time, 'T', ' ')))[:24] AS event_id
FROM container_events e LEFT JOIN launches l ON l.container_id = e.container_id AND action <> 'destroy'
WHERE object_type = 'container' AND attributes['org.example.role'] = 'worker'
    AND action IN ('create', 'start', 'die', 'kill', 'oom', 'destroy')
