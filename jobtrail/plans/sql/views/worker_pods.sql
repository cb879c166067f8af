-- The rows of worker pods, with their Job owners, containers and type label spelled out.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
    [o.name FOR o IN owners IF o.kind = 'Job'] AS job_owners,
    list_concat(container_statuses, init_container_statuses) AS containers,
    coalesce([n FOR n IN job_owners IF n <> ''][1], name) AS log_owner,
    coalesce(nullif(labels['org.example.job_type'], ''), labels['example.org/job-type']) AS label,
    CASE WHEN label IN ('copy', 'plugin', 'upload', 'delete') THEN label END AS label_type,
    watch_type IN ('LISTED', 'ADDED', 'MODIFIED') AND (container_statuses[1].state.running IS NOT NULL
        OR container_statuses[1].state.terminated IS NOT NULL) AS ready
FROM k8s_pod_events
WHERE namespace = 'default' AND labels['example.org/role'] = 'worker'
