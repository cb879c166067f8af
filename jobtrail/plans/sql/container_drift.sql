-- uses: docker_snapshots, docker_changes
SELECT s.seq, s.container_id, s.job_id, s.job_type, s.status AS snapshot_status,
    CASE WHEN c.cause <> 'destroy' THEN c.status END AS feed_status,
    CASE WHEN c.cause <> 'destroy' THEN c.seq END AS feed_seq
FROM docker_snapshots s ASOF LEFT JOIN docker_changes c ON c.container_id = s.container_id AND s.seq >= c.seq
WHERE s.cause = 'sweep' AND feed_status IS DISTINCT FROM snapshot_status
