-- The log events of both runtimes.
-- uses: log_text_lines, job_identity, worker_pods
WITH pods AS (
    SELECT uid AS source_id, log_owner AS container_name,
        regexp_replace(log_owner, '-(copy|upload|delete)$', '') AS job_id,
        coalesce(label_type, nullif(regexp_extract(log_owner, '-(copy|upload|delete)$', 1), ''), 'plugin') AS job_type
    FROM worker_pods
    WHERE ready
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq) = 1
), first_tails AS (
    SELECT runtime, source_id, arg_min(tail_id, seq) AS tail_id
    FROM log_chunks
    WHERE runtime = 'kubernetes' AND closed IS DISTINCT FROM 'waiting'
    GROUP BY ALL
), owned AS (
    SELECT runtime, seq, job_id, job_type, container_name
    FROM log_chunks JOIN job_identity ON container_id = source_id
    WHERE runtime = 'docker' AND container_name <> ''
    UNION ALL
    SELECT runtime, seq, job_id, job_type, container_name
    FROM log_chunks JOIN first_tails USING (runtime, source_id, tail_id) JOIN pods USING (source_id)
), pieces AS (
    SELECT seq, line_no, line, false AS eos, event_time FROM log_text_lines
    UNION ALL
    SELECT seq, 0, '', true, make_timestamp(epoch_us(received_at)) FROM log_chunks WHERE closed = 'eof'
)
SELECT runtime, seq, line_no,
    sha256(concat_ws(':', job_id, job_type, container_name, '',
        replace(strftime(event_time, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''), line))[:24] AS event_id,
    (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS shard, job_id, job_type, container_name, line, '' AS stream,
    eos, event_time
FROM owned JOIN pieces USING (seq)
