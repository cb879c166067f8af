-- The entries of the three streams.
SELECT * REPLACE (make_timestamp(epoch_us(added_at)) AS added_at)
FROM (
    SELECT 'status' AS event_type, * FROM status_stream
    UNION ALL SELECT 'logs', * FROM log_stream
    UNION ALL SELECT 'workflow', * FROM workflow_stream
)
