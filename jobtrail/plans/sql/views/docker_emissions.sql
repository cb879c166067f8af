-- The Docker status events, found by walking through each container's rows one at a time.
-- uses: docker_changes, docker_snapshots
WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY seq, feed) AS turn
    FROM (
        SELECT *, 0 AS feed FROM docker_changes
        UNION ALL BY NAME SELECT *, 1 AS feed FROM docker_snapshots WHERE cause IN ('list', 'sweep')
    )
), walk (container_id, turn, emits, remembered) AS (
    SELECT DISTINCT container_id, 0::BIGINT, false, '' FROM arrivals
    UNION ALL
    SELECT a.container_id, a.turn,
        CASE a.cause
            WHEN 'sweep' THEN a.status <> w.remembered
            WHEN 'destroy' THEN w.remembered NOT IN ('finishedSuccessfully', 'finishedWithError', 'undefined')
            ELSE true
        END AS sends,
        CASE WHEN a.cause = 'destroy' THEN '' WHEN sends THEN a.status ELSE w.remembered END
    FROM walk w JOIN arrivals a ON a.container_id = w.container_id AND a.turn = w.turn + 1
)
SELECT event_id, seq, feed, (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS shard, job_id, job_type, status,
    NULL::VARCHAR AS previous_status, image, cmd, message, exit_code, iso_time, 'docker' AS source, event_time, arrival
FROM arrivals JOIN walk USING (container_id, turn)
WHERE emits
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq, feed) = 1
