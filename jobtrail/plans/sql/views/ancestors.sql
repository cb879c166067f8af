-- Every run with itself, at distance 0, and with each of its ancestors.
-- uses: workflow_submit
WITH RECURSIVE parents AS (
    SELECT child.job_id, arg_max(parent.job_id, parent.request_id) AS parent
    FROM workflow_submit child
    JOIN workflow_submit parent ON parent.output_dir = child.input_dirs AND parent.request_id < child.request_id
    WHERE child.input_dirs <> ''
    GROUP BY child.job_id
), climb (job_id, ancestor, distance) AS (
    SELECT job_id, job_id, 0::BIGINT FROM workflow_submit
    UNION ALL
    SELECT c.job_id, p.parent, c.distance + 1 FROM climb c JOIN parents p ON p.job_id = c.ancestor
)
FROM climb
