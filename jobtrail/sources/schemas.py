"""Explicit schemas for the telemetry tables, so empty directories can be read and streamed without inference."""

from jobtrail.model import LOGS, STATUS, WORKFLOW

_LABELS_TYPE = "map<string, string>"
_CONTAINER_STATUSES_TYPE = """array<struct<
    name string, image string,
    state struct<
        waiting struct<reason string, message string>,
        running struct<started_at timestamp>,
        terminated struct<exit_code int>>>>"""

ENTRY_SCHEMA = "entry_id bigint, added_at timestamp, shard int, data string"
PENDING_SCHEMA = "entry_id bigint, event_type string, shard int, consumer string, times_delivered int, idle_ms bigint"

STREAM_TABLES = {
    STATUS: "status_stream",
    LOGS: "log_stream",
    WORKFLOW: "workflow_stream",
}

TABLE_SCHEMAS = {
    "container_events": f"""
        seq bigint, received_at timestamp, object_type string, action string, container_id string,
        attributes {_LABELS_TYPE}, time_nano bigint""",
    "container_inspects": f"""
        seq bigint, received_at timestamp, cause string, container_id string, name string,
        config struct<image string, cmd array<string>, labels {_LABELS_TYPE}>,
        state struct<
            status string, running boolean, paused boolean, oom_killed boolean, dead boolean,
            exit_code int, started_at string, finished_at string>""",
    "k8s_job_events": f"""
        seq bigint, received_at timestamp, watch_type string, namespace string, name string,
        labels {_LABELS_TYPE}, created_at timestamp,
        template struct<
            labels {_LABELS_TYPE},
            containers array<struct<name string, image string, command array<string>, args array<string>>>>,
        status struct<
            conditions array<struct<type string, status string>>, active int, succeeded int, failed int,
            start_time timestamp, completion_time timestamp>""",
    "k8s_pod_events": f"""
        seq bigint, received_at timestamp, watch_type string, namespace string, name string, uid string,
        labels {_LABELS_TYPE}, owners array<struct<kind string, name string>>, node string,
        container_statuses {_CONTAINER_STATUSES_TYPE}, init_container_statuses {_CONTAINER_STATUSES_TYPE}""",
    "docker_records": "seq bigint, received_at timestamp, cause string, data string",
    "k8s_records": "seq bigint, received_at timestamp, resource string, cause string, data string",
    "log_chunks": """
        seq bigint, received_at timestamp, tail_id bigint, runtime string, source_id string,
        text string, closed string""",
    **dict.fromkeys(STREAM_TABLES.values(), ENTRY_SCHEMA),
    "pending_entries": PENDING_SCHEMA,
    "workflow_requests": """
        request_id bigint, received_at timestamp, job_id string, body string,
        requires_copy_job boolean, requires_upload_job boolean""",
    "schedule_responses": "job_id string, step string, attempt int, compute_status string, error string",
    "api_calls": """
        call_id bigint, opened_at timestamp, job_id string, endpoint string, read_at timestamp,
        closed_at timestamp, page_limit int, page_offset int""",
}
