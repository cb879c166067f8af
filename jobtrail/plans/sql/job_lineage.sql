-- uses: ancestors
SELECT job_id, max(ancestor) FILTER (distance = 1) AS parent_job_id, arg_max(ancestor, distance) AS root_job_id,
    max(distance) AS depth
FROM ancestors
GROUP BY job_id
