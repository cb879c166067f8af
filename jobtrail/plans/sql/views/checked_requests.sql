-- Every submission with its body as `doc` and the fields at fault.
WITH documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM workflow_requests
)
SELECT *,
    CASE WHEN doc IS NULL THEN 'body' ELSE coalesce(array_to_string(list_filter(
        ['args', 'auid', 'cpu_limit', 'entrypoint', 'env', 'gpu_limit', 'image', 'input_dirs', 'memory_limit',
            'number_of_workers', 'output_dir', 'type'],
        lambda field: CASE
            WHEN json_type(doc, field) IS NULL THEN field IN ('image', 'entrypoint')
            WHEN field IN ('args', 'entrypoint', 'env') THEN json_type(doc, field) <> 'ARRAY' OR len(list_filter(
                range(json_array_length(doc, field)::BIGINT),
                lambda i: json_type(doc, '/' || field || '/' || i) <> 'VARCHAR')) > 0
            WHEN field LIKE '%limit' OR field = 'number_of_workers'
                THEN json_type(doc, field) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc->>field AS INTEGER) IS NULL
            ELSE json_type(doc, field) <> 'VARCHAR'
        END), ','), '')
    END AS bad_fields
FROM documents
