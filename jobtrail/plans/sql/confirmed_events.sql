-- uses: status_events
SELECT entry_id,
    sha256(concat_ws(':', job_id, job_type, 'confirmed_' || e.status, replace(iso_time, 'T', ' ')))[:24] AS event_id,
    (('0x' || md5(job_id)[:16])::UBIGINT % 8)::INT AS shard, job_id, job_type, 'confirmed_' || e.status AS status,
    e.status AS previous_status, image, cmd, 'confirmed by celery worker' AS message, exit_code, event_time, source
FROM status_events e
WHERE terminal
