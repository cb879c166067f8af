-- uses: ancestors, latest_statuses
SELECT a.job_id, arg_min(ancestor, a.distance) AS failed_job_id, min(a.distance) AS distance,
    count(*) AS failed_ancestors
FROM ancestors a JOIN latest_statuses s ON s.job_id = a.ancestor
WHERE a.distance > 0 AND job_type = 'plugin' AND status IN ('finishedWithError', 'undefined')
GROUP BY a.job_id
