-- Every entry with its payload as `doc`, if that is a JSON object, its time, and whether it is valid.
-- uses: entries
WITH documents AS (
    SELECT *, CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data::JSON END END AS doc
    FROM entries
), timed AS (
    SELECT *, doc->>'timestamp' AS stated,
        CASE WHEN regexp_full_match(stated,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(regexp_replace(stated, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)))
        END AS stated_time
    FROM documents
), fields (event_type, field, kinds, required) AS (
    VALUES
        ('status', 'job_id', ['VARCHAR'], true), ('status', 'job_type', ['VARCHAR'], true),
        ('status', 'status', ['VARCHAR'], true), ('status', 'previous_status', ['VARCHAR', 'NULL'], false),
        ('status', 'image', ['VARCHAR'], false), ('status', 'cmd', ['VARCHAR'], false),
        ('status', 'message', ['VARCHAR'], false), ('status', 'source', ['VARCHAR'], false),
        ('status', 'exit_code', ['BIGINT', 'UBIGINT', 'NULL'], false),
        ('logs', 'job_id', ['VARCHAR'], true), ('logs', 'job_type', ['VARCHAR'], true),
        ('logs', 'container_name', ['VARCHAR'], false), ('logs', 'line', ['VARCHAR'], false),
        ('logs', 'stream', ['VARCHAR'], false), ('logs', 'eos', ['BOOLEAN'], false),
        ('workflow', 'job_id', ['VARCHAR'], true), ('workflow', 'current_step', ['VARCHAR'], true),
        ('workflow', 'current_step_status', ['VARCHAR'], true), ('workflow', 'workflow_status', ['VARCHAR'], true),
        ('workflow', 'error', ['VARCHAR', 'NULL'], false)
), faulty AS (
    SELECT DISTINCT event_type, entry_id, true AS is_faulty
    FROM documents JOIN fields USING (event_type)
    WHERE CASE
        WHEN json_type(doc, field) IS NULL THEN required
        WHEN NOT list_contains(kinds, json_type(doc, field)) THEN true
        WHEN json_type(doc, field) = 'NULL' THEN false
        WHEN field = 'exit_code' THEN try_cast(doc->>field AS INTEGER) IS NULL
        WHEN field = 'job_type' THEN (doc->>field) NOT IN ('copy', 'plugin', 'upload', 'delete')
        WHEN field IN ('status', 'previous_status') THEN NOT regexp_full_match(
            doc->>field, 'notStarted|started|(confirmed_)?(finishedSuccessfully|finishedWithError|undefined)')
    END
)
SELECT event_type, entry_id, added_at, shard, data, doc,
    coalesce(stated_time, added_at) AS event_time,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time,
    doc IS NOT NULL AND is_faulty IS NULL
        AND coalesce(json_type(doc, 'event_id'), 'VARCHAR') = 'VARCHAR'
        AND (json_type(doc, 'timestamp') IS NULL OR stated_time IS NOT NULL) AS valid
FROM timed LEFT JOIN faulty USING (event_type, entry_id)
