-- uses: checked_requests
SELECT request_id, job_id,
    CASE WHEN bad_fields <> '' THEN 'rejected' WHEN request_id = run THEN 'started' ELSE 'already_started' END
        AS outcome,
    bad_fields, run AS run_request_id
FROM (SELECT *, min(request_id) FILTER (bad_fields = '') OVER (PARTITION BY job_id) AS run FROM checked_requests)
