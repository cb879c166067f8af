-- The Kubernetes status events, found by walking through each Job's rows one at a time.
-- uses: k8s_job_statuses, k8s_exit_codes, pod_failures, worker_pods
WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY seq, feed) AS turn
    FROM (
        SELECT seq, 0 AS feed, j.name AS job_name, watch_type, job_id, job_type, s.status, image, cmd, '' AS message,
            CASE WHEN s.status <> 'started' THEN exit_code END AS exit_code, event_time,
            make_timestamp(epoch_us(received_at)) AS arrival
        FROM k8s_job_events j LEFT JOIN k8s_job_statuses s USING (seq) LEFT JOIN k8s_exit_codes USING (seq)
        WHERE namespace = 'default' AND labels['example.org/role'] = 'worker'
            AND watch_type IN ('LISTED', 'ADDED', 'MODIFIED', 'DELETED')
        UNION ALL
        SELECT seq, 1, job_name, 'pod', job_id, job_type, 'finishedWithError', image, '', message, exit_code,
            received_at, received_at
        FROM pod_failures JOIN worker_pods USING (seq)
    )
), walk (job_name, turn, emits, earlier, remembered, failure_sent) AS (
    SELECT DISTINCT job_name, 0::BIGINT, false, '', '', false FROM arrivals
    UNION ALL
    SELECT a.job_name, a.turn,
        CASE a.watch_type
            WHEN 'DELETED' THEN false
            WHEN 'LISTED' THEN true
            WHEN 'pod' THEN NOT w.failure_sent AND w.remembered NOT IN ('finishedSuccessfully', 'finishedWithError')
            ELSE a.status <> w.remembered
        END AS sends,
        w.remembered,
        CASE WHEN a.watch_type = 'DELETED' THEN '' WHEN sends THEN a.status ELSE w.remembered END,
        a.watch_type <> 'DELETED' AND (w.failure_sent OR (sends AND a.watch_type = 'pod'))
    FROM walk w JOIN arrivals a ON a.job_name = w.job_name AND a.turn = w.turn + 1
), emitted AS (
    SELECT *, replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time
    FROM arrivals JOIN walk USING (job_name, turn)
    WHERE emits
)
SELECT sha256(concat_ws(':', job_id, job_type, status, replace(iso_time, 'T', ' ')))[:24] AS event_id, seq, feed,
    (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS shard, job_id, job_type, status,
    CASE WHEN watch_type IN ('ADDED', 'MODIFIED') THEN nullif(earlier, '') END AS previous_status,
    image, cmd, message, exit_code, iso_time, 'kubernetes' AS source, event_time, arrival
FROM emitted
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq, feed) = 1
