"""Tests for the jobs' side effects on the warehouse and for idempotent reruns."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from jobtrail import Warehouse, lookups
from jobtrail.jobs import delivery, loading, maintenance, workflows
from jobtrail.model import (
    ERRORED,
    JOB_TYPES,
    LOGS,
    STARTED,
    STATUS,
    SUCCEEDED,
    WORKFLOW,
)
from jobtrail.operators import recovery
from jobtrail.plans import forwarding, streams
from jobtrail.sources.log_index import LogIndex
from jobtrail.sources.tables import KeyedTable, Table
from jobtrail.streaming import consumers, forwarders, handlers, scheduling, waiting
from jobtrail.streaming.runner import await_queries
from tests.landing import (
    DOCKER_WORKER_LABELS,
    at,
    make_entry,
    log,
    pending,
    make_status_payload,
    request,
)
from tests.support import rows

NOW = at(5000)


def outage(*_):
    raise OSError("made-up outage")


def test_log_lines_are_published_to_one_shard_in_order_with_eos_last(landing, store):
    landing.land(
        container_inspects=[
            (1, at(0), "lookup", "c", "/a", {"labels": DOCKER_WORKER_LABELS})
        ]
    )
    for chunks in ([(3, "three", None), (2, "one\ntwo", None)], [(4, "four", "eof")]):
        landing.land(
            log_chunks=[
                (seq, at(0), 1, "docker", "c", text, close_reason)
                for seq, text, close_reason in chunks
            ]
        )
        await_queries(forwarders.forward_logs(landing.data, store, "podman"))
    published = [
        event[1:]
        for event in rows(store.stream(LOGS).events(), "entry_id", "line", "eos")
    ]
    assert published == [
        ("one", False),
        ("two", False),
        ("three", False),
        ("four", False),
        ("", True),
    ]
    assert {
        folder.name for folder in Path(store.stream(LOGS).path).glob("*/shard=*")
    } == {"shard=0"}


def test_status_consumer_confirms_stale_terminal_statuses_and_quarantines_invalid_entries(
    landing, store
):
    payloads = [
        make_status_payload(STARTED, 9),
        make_status_payload(ERRORED, 5),
        make_status_payload(f"confirmed_{SUCCEEDED}", 20),
        None,
        "{",
        {"job_id": 1},
    ]
    landing.land(status_stream=[make_entry(n, data) for n, data in enumerate(payloads)])
    await_queries(consumers.consume_statuses(landing.data.entry_stream(STATUS), store))
    assert rows(store.job_status.read(), "status", "updated_at") == [(STARTED, at(9))]
    assert rows(store.stream(STATUS).events(), "status", "event_time") == [
        (f"confirmed_{ERRORED}", at(5))
    ]
    assert rows(store.dead_letters(STATUS).read(), "origin_id", "reason", "data") == [
        (3, recovery.NO_PAYLOAD, ""),
        (4, recovery.NOT_JSON, "{"),
        (5, recovery.SCHEMA_MISMATCH, '{"job_id": 1}'),
    ]


def test_flush_marker_is_written_only_after_log_lines_are_stored(
    landing, store, monkeypatch
):
    def consume():
        await_queries(consumers.consume_logs(landing.data.entry_stream(LOGS), store))

    landing.land(
        log_stream=[
            make_entry(1, log("last words", 1)),
            make_entry(2, log("", 2, eos=True)),
            make_entry(3, "{"),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LogIndex, "add", outage)
        consume()
    assert rows(store.flush_markers.read()) == []
    landing.land(log_stream=[make_entry(4, log("", 4, "copy", eos=True))])
    consume()
    assert rows(store.log_index.read(), "line") == [("last words",)]
    assert rows(store.flush_markers.read(), "job_type", "expires_at") == [
        ("copy", at(3604)),
        ("plugin", at(3602)),
    ]


def test_each_reported_flush_is_one_write_triggered_by_size_or_timeout(landing, store):
    for batch in ([0, 1, 2, 3], [4]):
        landing.land(log_stream=[make_entry(n, log("x", n)) for n in batch])
        await_queries(
            consumers.consume_logs_in_batches(
                landing.data.entry_stream(LOGS), store, max_events=3, max_seconds=3
            )
        )
    size_flush, time_flush = rows(
        consumers.get_flush_reports_table(store).read(),
        "first_entry_id",
        "events",
        "reason",
        "flushed_at",
    )
    assert (size_flush[:3], time_flush[:3]) == ((0, 4, "size"), (4, 1, "time"))
    assert (time_flush[3] - size_flush[3]).total_seconds() >= 3
    assert store.log_index.version() == 2 and store.log_index.read().count() == 5


def test_logs_and_events_are_buffered_until_inspect_snapshot_arrives(landing, store):
    def forward():
        await_queries(
            *(
                job(landing.data, store, "docker")
                for job in (forwarders.forward_statuses, forwarders.forward_logs)
            )
        )
        return [
            event[1:]
            for event in rows(
                store.stream(STATUS).events(), "entry_id", "job_id", "message", "cmd"
            )
        ]

    def make_event(seq, action, name):
        return (
            seq,
            at(seq),
            "container",
            action,
            name,
            {**DOCKER_WORKER_LABELS, "name": name},
        )

    def make_inspect(seq, name):
        return (
            seq,
            at(seq),
            "lookup",
            name,
            name,
            {"labels": DOCKER_WORKER_LABELS, "cmd": ["run"]},
        )

    landing.land(
        container_events=[
            make_event(1, "start", "a"),
            make_event(2, "destroy", "a"),
            make_event(3, "die", "b"),
            make_event(4, "die", "c"),
        ],
        container_inspects=[make_inspect(5, "b")],
        log_chunks=[(1, at(1), 1, "docker", "a", "one\ntwo", "eof")],
    )
    assert forward() == [("b", "die", "run")]
    landing.land(
        container_inspects=[make_inspect(6, "a")],
        container_events=[make_event(7, "destroy", "b")],
    )
    assert forward()[1:] == [("a", "start", "run"), ("a", "destroy", "")]
    assert [
        line for _, line in rows(store.stream(LOGS).events(), "entry_id", "line")
    ] == ["one", "two", ""]
    waiting.release_overdue(
        store, patience_seconds=(datetime.now(UTC) - NOW).total_seconds()
    )
    assert forward()[3:] == [("c", "die", "")]


def test_status_arriving_before_its_request_advances_workflow(landing, store):
    copy_succeeded = make_entry(50, make_status_payload(SUCCEEDED, 50, "copy"))
    for table in (
        {"status_stream": [copy_succeeded]},
        {"workflow_requests": [request(1, "a")]},
    ):
        landing.land(**table)
        await_queries(
            consumers.orchestrate(
                landing.data, landing.data.entry_stream(STATUS), store
            )
        )
    assert rows(store.job_workflow.read(), "current_step") == [("plugin",)]


def test_end_to_end_pipeline_persists_outcome_and_is_idempotent(
    spark, tangle, store, monkeypatch
):
    def run_and_collect_tables():
        outcome = rows(
            forwarding.runtime_to_workflow_outcome(spark, tangle.path),
            "job_id",
            "current_step",
            "status",
        )
        assert set(outcome) <= set(
            rows(store.job_workflow.read(), "job_id", "current_step", "status")
        )
        assert "completed" in {step for _, step, _ in outcome}
        return [
            rows(table.read())
            for table in (store.job_status, store.job_workflow, store.workflow_history)
        ]

    monkeypatch.setattr(Warehouse, "temporary", lambda spark: store)
    assert run_and_collect_tables() == run_and_collect_tables()


def test_submit_is_idempotent(landing, store):
    landing.land(
        workflow_requests=[
            request(1, "a", image=None),
            request(2, "a", copy=False),
            request(3, "a"),
        ]
    )
    for _ in range(2):
        workflows.submit(store, landing.data.table("workflow_requests"))
        assert rows(store.job_workflow.read(), "request_id", "current_step") == [
            (2, "plugin")
        ]
        assert rows(
            store.workflow_history.read(), "current_step", "current_step_status"
        ) == [("plugin", STARTED)]
        assert rows(
            workflows.rejected_requests(store).read(), "request_id", "bad_fields"
        ) == [(1, "image")]
        assert rows(store.outbox.read(), "job_id", "step", "action") == [
            ("a", "plugin", "start")
        ]


@pytest.mark.parametrize("crashes_first", [False, True])
def test_late_scheduling_rejection_advances_workflow(
    landing, store, monkeypatch, crashes_first
):
    def orchestrate():
        await_queries(
            consumers.orchestrate(
                landing.data, landing.data.entry_stream(STATUS), store
            )
        )

    landing.land(workflow_requests=[request(1, "a", output_dir="out")])
    if crashes_first:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", outage)
            orchestrate()
    else:
        orchestrate()
    landing.land(schedule_responses=[("a", "copy", 1, None, "no room")])
    orchestrate()
    expected_events = [
        ("copy", STARTED, None),
        ("copy", ERRORED, "no room"),
        ("delete", STARTED, None),
    ]
    published = rows(
        store.stream(WORKFLOW).events(),
        "entry_id",
        "current_step",
        "current_step_status",
        "error",
    )
    assert [event[1:] for event in published] == expected_events
    assert rows(store.flush_markers.read(), "job_type") == [("copy",)]
    base_body = {"jid": "a", "cpu_limit": 1000, "memory_limit": 300}
    assert {
        endpoint: json.loads(body)
        for endpoint, body in rows(store.outbox.read(), "endpoint", "body")
    } == {
        "copyjobs": {**base_body, "input_dirs": "", "output_dir": "out"},
        "deletejobs": base_body,
    }


def test_cleanup_completes_workflow_exactly_once(landing, store):
    landing.land(
        workflow_requests=[request(1, "a", copy=False, upload=False)],
        status_stream=[
            make_entry(1, make_status_payload(ERRORED, 1)),
            make_entry(20, make_status_payload(SUCCEEDED, 20, "delete")),
        ],
        log_stream=[make_entry(23, log("", 23, "delete", eos=True))],
    )
    data = landing.data
    delivery.apply_logs(store, data.events(LOGS))
    workflows.backfill(
        store,
        data.table("workflow_requests"),
        data.table("schedule_responses"),
        data.events(STATUS),
    )
    for expected in ([(2, at(24))], []):
        completed = workflows.complete(store, data.events(STATUS), data.events(LOGS))
        assert rows(completed, "retries", "completed_at") == expected
        assert rows(store.job_workflow.read(), "current_step", "status") == [
            ("completed", ERRORED)
        ]
        assert rows(
            store.workflow_history.read(), "current_step_status", "workflow_status"
        ) == [(SUCCEEDED, ERRORED)]
        assert rows(store.outbox.read(), "step", "action") == [
            (step, "remove") for step in sorted(JOB_TYPES)
        ]
        assert rows(store.flush_markers.read()) == []


def test_history_continues_numbering_and_skips_duplicate_ids(landing, store):
    def make_event(entry_id, step):
        statuses = {"current_step_status": STARTED, "workflow_status": "running"}
        return make_entry(entry_id, {"job_id": "a", "current_step": step, **statuses})

    for batch in (
        [make_event(1, "copy")],
        [make_event(2, "copy"), make_event(3, "plugin")],
    ):
        landing.land(workflow_stream=batch)
        workflows.record_history(store, landing.data.events(WORKFLOW))
    assert rows(store.workflow_history.read(), "pos", "entry_id") == [(1, 1), (2, 3)]


def test_repeated_merge_marks_reports_as_stale(landing, store):
    landing.land(status_stream=[make_entry(1, make_status_payload(STARTED, 1))])
    for change in ("inserted", "stale"):
        assert rows(
            loading.merge_reports(store, landing.data.events(STATUS)), "change"
        ) == [(change,)]
        assert rows(store.job_status.read(), "status") == [(STARTED,)]


def test_reclaims_pending_status_entries(landing, store):
    landing.land(
        status_stream=[
            make_entry(1, make_status_payload(STARTED, 1)),
            make_entry(2, "{"),
            make_entry(3, make_status_payload(ERRORED, 3)),
            make_entry(4, "{"),
        ],
        pending_entries=[
            pending(1, STATUS),
            pending(2, STATUS),
            pending(3, STATUS, 5),
            pending(4, STATUS, 9, 1),
        ],
    )
    args = (
        store,
        landing.data.entries(STATUS),
        landing.data.table("pending_entries"),
        STATUS,
        NOW,
    )
    without_quarantine = delivery.reclaim(
        *args, recovery.RecoveryPolicy(keep_dead_letters=False)
    )
    assert rows(without_quarantine, "entry_id", "outcome") == [
        (1, "acked"),
        (2, "retry"),
        (3, "dropped"),
        (4, "wait"),
    ]
    assert rows(store.dead_letters(STATUS).read()) == []
    for _ in range(2):
        delivery.reclaim(*args)
    assert rows(store.job_status.read(), "status") == [(STARTED,)]
    assert rows(store.pending(STATUS).read(), "entry_id", "times_delivered") == [
        (2, 2),
        (4, 9),
    ]
    dead_letters = rows(
        store.dead_letters(STATUS).read(),
        "origin_id",
        "origin_stream",
        "reason",
        "dead_at",
    )
    assert dead_letters == [(3, "stream:job-status:0", recovery.EXHAUSTED, NOW)]
    delivery.drain(*args)
    assert rows(store.pending(STATUS).read()) == []
    assert rows(store.dead_letters(STATUS).read(), "origin_id") == [(2,), (3,), (4,)]
    maintenance.trim_dead_letters(store, STATUS, cap=2)
    assert rows(store.dead_letters(STATUS).read(), "origin_id") == [(3,), (4,)]


def test_log_entries_stay_pending_until_write_succeeds(landing, store, monkeypatch):
    landing.land(
        log_stream=[make_entry(1, log("x", 1)), make_entry(2, log("", 2, eos=True))],
        pending_entries=[pending(1, LOGS), pending(2, LOGS)],
    )
    pending_table = store.pending(LOGS)
    pending_table.replace(
        landing.data.table("pending_entries").withColumn("as_of", lit(NOW))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LogIndex, "add", outage)
        delivery.reclaim(
            store, landing.data.entries(LOGS), pending_table.read(), LOGS, NOW
        )
    assert pending_table.read().count() == 2
    delivery.reclaim(store, landing.data.entries(LOGS), pending_table.read(), LOGS, NOW)
    assert pending_table.read().count() == 0
    assert rows(store.log_index.read(), "line") == [("x",)]
    assert rows(store.flush_markers.read(), "expires_at") == [(at(8600),)]


def test_handler_is_attempted_at_most_three_times(landing, store):
    calls = []

    def flaky_handler(event):
        calls.append(event["job_id"])
        if calls.count(event["job_id"]) <= int(event["message"]):
            raise ConnectionError("not now")

    status_entries = [
        make_entry(n, make_status_payload(STARTED, n, job_id=f"j{n}", message=str(n)))
        for n in (0, 2, 3)
    ]
    landing.land(
        status_stream=[*status_entries, make_entry(4, "{"), make_entry(5, None)]
    )
    policy = handlers.RetryPolicy(first_pause_seconds=0.01)
    await_queries(
        handlers.deliver_to_handler(
            landing.data.entry_stream(STATUS), store, "flaky", flaky_handler, policy
        )
    )
    assert rows(
        handlers.get_handled_entries_table(store, "flaky").read(),
        "entry_id",
        "outcome",
        "attempts",
        "error",
    ) == [
        (0, "acked", 1, None),
        (2, "acked", 3, None),
        (3, "pending", 3, "ConnectionError: not now"),
        (4, "pending", 0, "malformed"),
        (5, "dead_letter", 0, "missing"),
    ]
    assert rows(store.pending(STATUS).read(), "entry_id") == [(3,), (4,)]
    assert handlers.RetryPolicy(tries=7).pauses() == [0, 0.2, 0.4, 0.8, 1.6, 2, 2]


def test_pending_entries_are_redelivered_until_retries_are_exhausted(landing, store):
    landing.land(
        status_stream=[
            make_entry(1, make_status_payload(STARTED, 1)),
            make_entry(2, make_status_payload(STARTED, 2, job_id="")),
        ],
        pending_entries=[
            pending(entry_id, STATUS, times_delivered=4, idle_ms=0)
            for entry_id in (1, 2)
        ],
    )
    pending_table = store.pending(STATUS)
    pending_table.replace(
        landing.data.table("pending_entries").withColumn("as_of", lit(at(0)))
    )

    def redeliver_at(seconds):
        entries = landing.data.entries(STATUS)
        handler = handlers.make_consistency_handler()
        return rows(
            handlers.redeliver_to_handler(
                entries, store, "check", handler, at(seconds)
            ),
            "entry_id",
            "outcome",
        )

    assert redeliver_at(20) == [(1, "wait"), (2, "wait")]
    assert redeliver_at(30) == [(1, "acked"), (2, "retry")]
    assert redeliver_at(60) == [(2, "dead_letter")]
    assert rows(pending_table.read()) == []
    assert rows(store.dead_letters(STATUS).read(), "origin_id") == [(2,)]


def test_resharding_preserves_payloads_and_quarantines_invalid_entries(landing, store):
    valid_entry = make_entry(1, make_status_payload(STARTED, 1, unknown="kept"))
    landing.land(status_stream=[valid_entry, make_entry(2, "{")])
    streams = {STATUS: landing.data.entries(STATUS)}
    with pytest.raises(ValueError):
        maintenance.reshard_streams(store, streams, 0)
    resharded = maintenance.reshard_streams(store, streams, 1)
    assert rows(resharded.read(), "data") == [(valid_entry["data"],)]
    assert list(Path(resharded.path).glob("*/event_type=status/new_shard=0/*.parquet"))
    assert rows(store.dead_letters(STATUS).read(), "origin_id") == [(2,)]


def test_rebuild_keeps_only_live_flush_markers(landing, store):
    completion = {
        "job_id": "done",
        "current_step": "completed",
        "current_step_status": "",
        "workflow_status": "",
    }
    closed_at = {"old": 1400, "live": 1401, "done": 1402}
    eos_entries = [
        make_entry(second, log("", second, job_id=job, eos=True))
        for job, second in closed_at.items()
    ]
    landing.land(log_stream=eos_entries, workflow_stream=[make_entry(1402, completion)])
    states = maintenance.rebuild_flush_markers(
        store, landing.data.log_closings(), landing.data.events(WORKFLOW), NOW
    )
    assert rows(states.filter(col("state") != "live"), "job_id", "state") == [
        ("done", "cleared"),
        ("old", "expired"),
    ]
    assert rows(store.flush_markers.read(), "job_id") == [("live",)]


def test_retries_preserve_per_job_event_order(landing, store, tmp_path):
    call_log = tmp_path / "calls"

    def fail_once_on_even_ids(event):
        with call_log.open("a") as file:
            print(event["job_id"], event["entry_id"], file=file)
        if (
            event["entry_id"] % 2 == 0
            and call_log.read_text().count(f"a {event['entry_id']}\n") == 1
        ):
            raise ConnectionError("not now")

    landing.land(
        status_stream=[
            make_entry(n, make_status_payload(STARTED, n, job_id="ab"[n // 5]))
            for n in range(6)
        ]
    )
    policy = handlers.RetryPolicy(first_pause_seconds=0.05, wave_events=2)
    entries = landing.data.entry_stream(STATUS)
    await_queries(
        handlers.deliver_to_handler(
            entries, store, "ordered", fail_once_on_even_ids, policy
        )
    )
    assert [
        line[2] for line in call_log.read_text().splitlines() if line[0] == "a"
    ] == list("00122344")


def test_failed_entry_is_tracked_in_metrics_redelivered_and_dead_lettered(
    spark, landing, store, monkeypatch
):
    landing.land(
        status_stream=[
            make_entry(1, make_status_payload("undefined", 1)),
            make_entry(2, "{"),
            make_entry(3, make_status_payload(STARTED, 3)),
        ]
    )
    monkeypatch.setattr(Warehouse, "temporary", lambda spark: store)
    assert rows(streams.handler_redelivery(spark, landing.path)) == [
        (1, 0, "consumer", "acked", 2, 3, "unavailable"),
        (2, 0, "consumer", "dead_letter", 5, 5, "invalid"),
    ]
    metrics = (
        maintenance.metrics_table(store)
        .read()
        .filter("stream_name = 'stream:job-status:0'")
    )
    counts = [
        row[1:] for row in rows(metrics, "recorded_at", "pending", "dead_letters")
    ]
    assert counts == [(2, 0), (2, 0), (1, 0), (1, 0), (1, 0), (0, 1)]
    assert rows(store.dead_letters(STATUS).read(), "origin_id", "reason", "data") == [
        (2, recovery.EXHAUSTED, "{")
    ]


def test_repeated_reclaim_publishes_one_confirmation(landing, store):
    landing.land(
        status_stream=[make_entry(1, make_status_payload(ERRORED, 1))],
        pending_entries=[pending(1, STATUS)],
    )
    for _ in range(2):
        delivery.reclaim(
            store,
            landing.data.entries(STATUS),
            landing.data.table("pending_entries"),
            STATUS,
            NOW,
        )
    assert rows(store.stream(STATUS).events(), "status") == [(f"confirmed_{ERRORED}",)]


def test_request_with_response_is_not_resent_after_crash(landing, store, monkeypatch):
    landing.land(
        workflow_requests=[request(1, "a")],
        schedule_responses=[("a", "copy", 1, None, "no room")],
    )
    sent_steps = []
    replay_control_plane = scheduling.make_replay_control_plane(
        landing.data.table("schedule_responses")
    )

    def spy_control_plane(requests):
        sent_steps.extend(rows(requests, "step"))
        return replay_control_plane(requests)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(workflows, "apply_answers", outage)
        scheduling.submit_and_schedule(landing.data, store, spy_control_plane)
    scheduling.submit_and_schedule(landing.data, store, spy_control_plane)
    assert sent_steps == [("copy",), ("delete",)]
    assert rows(store.flush_markers.read(), "job_type") == [("copy",)]
    assert rows(store.workflow_history.read(), "pos", "error") == [
        (1, None),
        (2, "no room"),
        (3, None),
    ]


def test_dead_letter_is_replayed_once_with_original_id_and_time(
    landing, store, monkeypatch
):
    payload_without_timestamp = {"job_id": "a", "job_type": "plugin", "status": STARTED}
    landing.land(
        status_stream=[make_entry(7, payload_without_timestamp), make_entry(8, None)],
        pending_entries=[pending(7, STATUS, 5)],
    )
    delivery.quarantine_due(
        store,
        landing.data.entries(STATUS),
        landing.data.table("pending_entries"),
        STATUS,
        NOW,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "rewrite", outage)
        delivery.replay_dead_letters(store, STATUS)
    assert rows(delivery.replay_dead_letters(store, STATUS), "entry_id", "effect") == [
        (7, "inserted")
    ]
    identity_columns = ("event_id", "event_time")
    assert rows(store.stream(STATUS).events(), *identity_columns) == rows(
        landing.data.events(STATUS), *identity_columns
    )
    assert rows(store.dead_letters(STATUS).read(), "origin_id") == [(8,)]


def test_consumers_and_metrics_exclude_trimmed_entries(landing, store):
    stream = store.stream(LOGS)
    for batch in ([1, 2], [3, 4, 5]):
        landing.land(log_stream=[make_entry(n, log("x", n)) for n in batch])
        stream.load(landing.data.entries(LOGS))
    for _ in range(2):
        [retired_path] = maintenance.enforce_caps(store, {LOGS: 2})
        assert rows(store.spark.read.parquet(retired_path), "entry_id") == [(1,), (2,)]
    await_queries(consumers.consume_logs(stream.entry_stream(), store))
    assert rows(store.log_index.read(), "entry_id") == [(4,), (5,)]
    assert (
        sum(entries for (entries,) in rows(lookups.get_stream_health(store), "entries"))
        == 2
    )
