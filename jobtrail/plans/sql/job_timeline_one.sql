-- uses: timelines
SELECT call_id, pos, phase, event_type, entry_id, event_id, iso_time,
    CASE
        WHEN event_type = 'logs' THEN to_json(struct_pack(
            event_id, job_id, job_type, container_name, line, stream, eos, "timestamp" := iso_time))
        WHEN event_type = 'workflow' THEN to_json(struct_pack(
            event_id, job_id, current_step, current_step_status, workflow_status, error, "timestamp" := iso_time))
        WHEN phase = 'replay' THEN to_json(struct_pack(
            job_id, job_type, status, image, cmd, message, exit_code, source, event_id, updated_at := iso_time))
        ELSE to_json(struct_pack(
            event_id, job_id, job_type, status, previous_status, image, cmd, message, exit_code, source,
            "timestamp" := iso_time))
    END::VARCHAR AS frame
FROM timelines
WHERE endpoint <> 'all'
