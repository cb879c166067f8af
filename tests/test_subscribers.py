"""Test event delivery and materialization in the subscriber service, using synthetic events."""

from jobtrail.model import LOGS, STARTED, STATUS, WORKFLOW
from jobtrail.operators import subscriptions
from jobtrail.scratch import materialize
from jobtrail.streaming import subscribers
from tests.landing import at
from tests.support import frame, rows


def call(call_id, job_id, opened_seconds):
    return (
        call_id,
        job_id,
        subscriptions.ALL,
        at(opened_seconds),
        at(opened_seconds),
        None,
    )


def make_event(event_type, seconds, event_id, job_id="a", **extra_fields):
    ordering_fields = {
        "seq": seconds,
        "part": 0,
        "added_at": at(seconds),
        "event_time": at(seconds),
    }
    return {
        "event_type": event_type,
        "event_id": event_id,
        "job_id": job_id,
        "job_type": "plugin",
        **ordering_fields,
        **extra_fields,
    }


def make_log_event(seconds, text, job_id="a"):
    return make_event(LOGS, seconds, text, job_id, line=text, eos=False)


def serve_and_collect(store, calls, events):
    batch = frame(store.spark, calls, subscribers._CALL_SCHEMA), frame(
        store.spark, events, subscribers._EVENT_SCHEMA
    )
    subscribers._serve_batch(store, *batch)
    return rows(
        subscribers.get_served_events_table(store).read(),
        "call_id",
        "pos",
        "phase",
        "shown",
    )


def test_lines_are_materialized_once_for_subscribed_jobs_only(store, monkeypatch):
    materialized_lines = []

    def spy_materialize(events):
        materialized_df = materialize(events)
        if "line" in materialized_df.columns:
            materialized_lines.extend(rows(materialized_df, "line"))
        return materialized_df

    for module in (subscribers, subscriptions):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    delivered = serve_and_collect(
        store,
        [call(1, "a", 5)],
        [
            make_log_event(1, "early"),
            make_log_event(2, "unwatched", "b"),
            make_log_event(9, "late"),
        ],
    )
    assert delivered == [(1, 1, "replay", "early"), (1, 2, "live", "late")]
    assert materialized_lines == [("early",), ("late",)]


def test_replay_keeps_duplicates_and_live_phase_skips_replayed_events(store):
    events = [
        make_log_event(1, "again"),
        make_log_event(2, "again"),
        make_log_event(3, None),
        make_log_event(8, "again"),
        make_log_event(9, None),
    ]
    replayed = [
        (1, 1, "replay", "again"),
        (1, 2, "replay", "again"),
        (1, 3, "replay", None),
    ]
    assert serve_and_collect(store, [call(1, "a", 5)], events) == [
        *replayed,
        (1, 4, "live", None),
    ]


def test_handles_resent_events_null_keys_and_id_shared_with_unsubscribed_job(store):
    calls = [call(1, "a", 5), call(2, "a", 25), call(3, None, 5), call(4, "quiet", 5)]
    events = [
        make_event(WORKFLOW, 1, "shared", "b", current_step="copy"),
        make_event(WORKFLOW, 2, "shared", current_step="upload"),
        make_event(STATUS, 10, "old", status="notStarted", source="docker"),
        make_event(STATUS, 20, "new", status=STARTED, source="docker"),
        make_event(
            STATUS, 30, "old", status="notStarted", source="docker", event_time=at(10)
        ),
        *[make_log_event(40, "twice")] * 2,
        make_log_event(41, "nobody's", None),
        make_log_event(42, None),
    ]
    assert serve_and_collect(store, calls, events) == [
        *(
            (1, pos, "live", shown)
            for pos, shown in enumerate(["notStarted", STARTED, "twice", None], 1)
        ),
        (2, 1, "replay", STARTED),
        *(
            (2, pos, "live", shown)
            for pos, shown in enumerate(["notStarted", "twice", None], 2)
        ),
    ]
