"""Tests for ingesting raw runtime JSON into typed feeds. All records, including malformed ones, are synthetic."""

import json

import pyarrow.parquet as pq

from jobtrail.model import ERRORED, STATUS, SUCCEEDED
from jobtrail.operators import kubernetes
from jobtrail.plans import runtimes
from jobtrail.streaming import forwarders, ingest, waiting
from jobtrail.streaming.runner import await_queries
from tests.landing import DOCKER_WORKER_LABELS, START_TIME, at
from tests.support import rows, get_sample_folder


def test_docker_records_are_forwarded_exactly_once(landing, store):
    attributes = {**DOCKER_WORKER_LABELS, "name": "j-copy", "exitCode": "3"}
    event = json.dumps(
        {
            "Type": "container",
            "Action": "die",
            "Actor": {"ID": "c", "Attributes": attributes},
        }
    )
    config = {"Image": "tool", "Cmd": ["run", "it"], "Labels": DOCKER_WORKER_LABELS}
    inspect = json.dumps(
        {"Id": "c", "Name": "/j-copy", "Config": config, "State": {}}, indent=2
    )
    malformed = [None, "{", f"{event} x", f"[{event}]", event.replace('"ID"', '"id"')]
    events = [(seq, "event", data) for seq, data in enumerate([*malformed, event])]
    for records in (events, [(10, "lookup", inspect)]):
        landing.land(
            docker_records=[
                (seq, START_TIME, cause, data) for seq, cause, data in records
            ]
        )
        await_queries(ingest.ingest_docker(landing.data, store))
    assert rows(
        ingest.get_unused_records_table(store, "docker_records").read(), "seq", "data"
    ) == list(enumerate(malformed))
    waiting.advance_deadline(store)
    await_queries(
        forwarders.forward_statuses(ingest.get_ingested_feeds(store), store, "docker")
    )
    forwarded = rows(
        store.stream(STATUS).events(),
        "job_id",
        "job_type",
        "status",
        "image",
        "cmd",
        "exit_code",
    )
    assert forwarded == [("j", "copy", ERRORED, "tool", "run it", 3)]


def test_kubernetes_records_are_ingested_skipped_or_rejected(landing, store):
    metadata = {
        "namespace": "default",
        "name": "j",
        "uid": "u",
        "ownerReferences": [{"kind": "Job", "name": "j"}],
    }
    job = {
        "metadata": {**metadata, "creationTimestamp": "2026-04-30"},
        "spec": {
            "template": {
                "spec": {"containers": [{"image": "tool", "command": ["run"]}]}
            }
        },
        "status": {"succeeded": 1, "completionTime": "2026-04-30T23:00:09Z"},
    }
    waiting_status = {"state": {"waiting": {"reason": "ErrImagePull"}}}
    pod = {
        "metadata": metadata,
        "status": {"initContainerStatuses": [None, waiting_status]},
    }
    records = [
        ("jobs", "list", job),
        ("pods", "watch", {"type": "ADDED", "object": pod}),
        ("pods", "watch", {"type": "ERROR", "object": {"status": "Failure"}}),
        ("pods", "watch", {"object": pod}),
        ("pods", "list", {"metadata": {"namespace": "default", "name": "no uid"}}),
        ("nodes", "list", job),
    ]
    landing.land(
        k8s_records=[
            (n, START_TIME, *fields, json.dumps(data))
            for n, (*fields, data) in enumerate(records)
        ]
    )
    await_queries(ingest.ingest_kubernetes(landing.data, store))
    jobs, pods = map(
        ingest.get_ingested_feeds(store).table, ("k8s_job_events", "k8s_pod_events")
    )
    assert rows(jobs, "watch_type", "created_at") == [("LISTED", None)]
    assert rows(kubernetes.job_statuses(jobs), "status", "cmd", "event_time") == [
        (SUCCEEDED, "run", at(9))
    ]
    assert rows(kubernetes.pod_failures(pods), "job_id", "message") == [
        ("j", "ErrImagePull: pod ErrImagePull")
    ]
    unused = rows(
        ingest.get_unused_records_table(store, "k8s_records").read(), "seq", "outcome"
    )
    assert unused == [(2, "skipped"), (3, "rejected"), (4, "rejected"), (5, "rejected")]


def get_json_value(data, *path):
    """Parse JSON with Python's parser and return the value at `path`, or None if it is missing or parsing fails."""
    try:
        value = json.loads(data)
        for key in path:
            value = value[key]
        return value
    except (TypeError, ValueError, KeyError):
        return None


def format_labels(labels):
    return tuple(
        sorted(
            f"{key}={value}"
            for key, value in (labels or {}).items()
            if value is not None
        )
    )


def test_docker_ingest_matches_python_reference(spark):
    def build_expected_row(seq, received_at, cause, data):
        if cause == "event" and None not in (
            get_json_value(data, "Type"),
            get_json_value(data, "Action"),
            get_json_value(data, "Actor", "ID"),
        ):
            return (
                seq,
                "event",
                format_labels(get_json_value(data, "Actor", "Attributes")),
                get_json_value(data, "timeNano"),
                None,
            )
        if cause != "event" and get_json_value(data, "Id") is not None:
            return (
                seq,
                "inspect",
                format_labels(get_json_value(data, "Config", "Labels")),
                None,
                get_json_value(data, "State", "Dead"),
            )
        return seq, "rejected", None, None, None

    folder = get_sample_folder("sf0.01")
    actual = rows(
        runtimes.docker_json_ingest(spark, folder),
        "seq",
        "outcome",
        "labels",
        "time_nano",
        "dead",
    )
    assert actual == sorted(
        build_expected_row(**row)
        for row in pq.read_table(f"{folder}/docker_records.parquet").to_pylist()
    )


def test_kubernetes_ingest_matches_python_reference(spark):
    def build_expected_row(seq, received_at, resource, cause, data):
        watch_type, root = (
            ("LISTED", [])
            if cause == "list"
            else (get_json_value(data, "type"), ["object"])
        )
        if (
            root
            and isinstance(watch_type, str)
            and watch_type not in ("ADDED", "MODIFIED", "DELETED")
        ):
            return seq, "skipped", None, None, None
        required = ["name", "namespace"] + ["uid"] * (resource == "pods")
        if watch_type is None or any(
            get_json_value(data, *root, "metadata", key) is None for key in required
        ):
            return seq, "rejected", None, None, None
        labels = format_labels(get_json_value(data, *root, "metadata", "labels"))
        return (
            seq,
            resource[:-1],
            watch_type,
            labels,
            get_json_value(data, *root, "status", "succeeded"),
        )

    folder = get_sample_folder("sf0.01")
    actual = rows(
        runtimes.k8s_json_ingest(spark, folder),
        "seq",
        "outcome",
        "watch_type",
        "labels",
        "succeeded",
    )
    assert actual == sorted(
        build_expected_row(**row)
        for row in pq.read_table(f"{folder}/k8s_records.parquet").to_pylist()
    )
