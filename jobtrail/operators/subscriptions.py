"""Event delivery to subscribers: a replay of the job's stored history, followed by its live events."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    stack,
    unix_micros,
    when,
)

from jobtrail.concurrency import run_concurrently, map_concurrently
from jobtrail.functions.times import format_iso_timestamp
from jobtrail.model import EVENT_TYPES, LOGS, STATUS, WORKFLOW
from jobtrail.operators.events import STATUS_DETAILS, deduplicate_events, lines
from jobtrail.operators.paging import paginate_latest_lines
from jobtrail.operators.serving import stored_statuses
from jobtrail.operators.shards import union_streams
from jobtrail.scratch import materialize
from jobtrail.skew.intervals import interval_join
from jobtrail.skew.keyed import (
    STEP_KEY,
    first_per_key,
    semi_join,
    zero_if_null,
    skew_join,
    union_all,
)
from jobtrail.skew.ordered import running_last, numbered, running, total
from jobtrail.sources.payloads import encode_event, to_json_object

ALL = "all"
SUBSCRIPTION_ENDPOINTS = (*EVENT_TYPES, ALL)
REPLAY_LINES = 5000
REPLAY_ORDER = (STATUS, WORKFLOW, LOGS)
QUEUE_SIZE = 1000

_FEED_KEY = ["job_id", "event_type"]
_DELIVERY_KEY = ["call_id", "event_id"]
_LIVE_PHASE_RANK = len(REPLAY_ORDER)
_MAX_TIMESTAMP_US = 1 << 58

# Builds the payload sent to a subscriber, given the event type and whether it is a replayed status.
Renderer = Callable[[str, bool], Column]


def headline(event_type: str, replayed: bool) -> Column:
    """Render an event as its status, workflow step or log line, depending on its type."""
    return col({STATUS: "status", WORKFLOW: "current_step", LOGS: "line"}[event_type])


def json_frame(event_type: str, replayed: bool) -> Column:
    """Render an event as JSON. Replayed statuses use the row format of the status table."""
    if replayed and event_type == STATUS:
        return to_json_object(
            *STEP_KEY,
            *STATUS_DETAILS,
            format_iso_timestamp("event_time").alias("updated_at"),
        )
    return encode_event(event_type)


def _closed_us() -> Column:
    return coalesce(unix_micros("closed_at"), lit(_MAX_TIMESTAMP_US))


def _open_periods(subscriptions: DataFrame) -> DataFrame:
    endpoint = col("endpoint")
    event_types = when(endpoint == ALL, lit(list(EVENT_TYPES))).otherwise(
        array(endpoint)
    )
    return subscriptions.filter(col("job_id") != "").select(
        "call_id",
        "job_id",
        "opened_at",
        "closed_at",
        explode(event_types).alias("event_type"),
    )


def live_events(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Fan out each event to every matching subscription open at its arrival time, adding `call_id`.

    `events` must have an `event_type` column. Events without a job id are not delivered.
    """
    opened_us = unix_micros("opened_at")
    added_us = unix_micros("added_at")
    joined = interval_join(
        events,
        _open_periods(subscriptions),
        _FEED_KEY,
        added_us,
        opened_us + 1,
        _closed_us(),
    )
    return joined.drop("opened_at", "closed_at")


def distinct_live_events(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Return `live_events` deduplicated by subscription, event id and type, keeping the first arrival.

    A resent event is new only to subscriptions opened since its previous occurrence, so it is joined only to those.
    """
    previous_added_us = running_last(unix_micros("added_at")).before
    occurrences = materialize(
        running(
            events,
            [*_FEED_KEY, "event_id"],
            ["added_at", "entry_id"],
            previous=previous_added_us,
        )
    )
    opened_us = unix_micros("opened_at")
    added_us = unix_micros("added_at")
    duplicates = materialize(occurrences.filter("previous IS NOT NULL"))
    resent = interval_join(
        _open_periods(subscriptions),
        duplicates,
        _FEED_KEY,
        opened_us,
        col("previous"),
        added_us - 1,
    )
    resent = resent.filter(added_us <= _closed_us()).drop("opened_at", "closed_at")
    return (
        live_events(subscriptions, occurrences.filter("previous IS NULL"))
        .unionByName(resent)
        .drop("previous")
    )


def _type_rank() -> Column:
    """Rank event types alphabetically to break ties between events with the same arrival time."""
    return array_position(lit(sorted(EVENT_TYPES)), col("event_type"))


def backlog(
    subscriptions: DataFrame, events: DataFrame, queue_size: int = QUEUE_SIZE
) -> DataFrame:
    """Return each subscriber's queued events and dropped event count, assuming it never reads its queue.

    Subscribers to the same job and endpoint share a feed, whose events are numbered once. The sequence
    numbers at a subscription's open and close times determine the retained range, so dropped events are
    counted without being joined to the subscription.
    """
    feed_key = ["job_id", "endpoint"]
    open_rank = len(EVENT_TYPES) + 1
    close_rank = len(EVENT_TYPES) + 2
    bounds = stack(
        lit(2), unix_micros("opened_at"), lit(open_rank), _closed_us(), lit(close_rank)
    )
    boundary_rows = subscriptions.filter(col("job_id") != "").select(
        *feed_key, "call_id", bounds.alias("at", "turn")
    )
    feed_events = semi_join(
        events.withColumn("endpoint", explode(array("event_type", lit(ALL)))),
        boundary_rows,
        feed_key,
    )
    arrivals = feed_events.withColumns(
        {"at": unix_micros("added_at"), "turn": _type_rank()}
    )
    combined = materialize(
        union_all([arrivals, boundary_rows]).withColumn(
            "id", coalesce("call_id", "entry_id")
        )
    )
    is_event = col("call_id").isNull()
    sequenced = materialize(
        running(
            combined, feed_key, ["at", "turn", "id"], number=total(is_event.cast("int"))
        )
    )

    open_seq, close_seq = (
        F.max(when(col("turn") == rank, col("number")))
        for rank in (open_rank, close_rank)
    )
    dropped = greatest(close_seq - open_seq - queue_size, lit(0))
    queue_slots = (
        sequenced.filter(~is_event)
        .groupBy("call_id", *feed_key)
        .agg(
            dropped.alias("dropped"),
            when(
                close_seq > open_seq, sequence(open_seq + dropped + 1, close_seq)
            ).alias("kept"),
        )
        .select(
            "call_id", *feed_key, "dropped", posexplode("kept").alias("index", "number")
        )
    )
    return skew_join(
        queue_slots, sequenced.filter(is_event).drop("call_id"), [*feed_key, "number"]
    ).select(
        "call_id",
        (col("index") + 1).alias("pos"),
        "event_type",
        "entry_id",
        "event_id",
        "dropped",
    )


def _replay(
    calls: DataFrame, event_type: str, events: DataFrame, replay_lines: int
) -> DataFrame:
    """Return the ids of one type's stored events to replay for each call. The sort key is (`turn`, `entry_id`)."""
    if event_type == STATUS:
        replayed = stored_statuses(calls, events, "event_id").withColumnRenamed(
            "pos", "turn"
        )
    elif event_type == WORKFLOW:
        history = deduplicate_events(events, "job_id", "added_at")
        start_times = history.groupBy("job_id").agg(F.min("added_at").alias("began_at"))
        timestamps_us = map(unix_micros, ("added_at", "began_at", "read_at"))
        intervals = skew_join(calls, start_times, ["job_id"])
        replayed = interval_join(
            history, intervals, ["job_id"], *timestamps_us
        ).withColumn("turn", lit(0))
    else:
        page_requests = calls.withColumns({"skip": lit(0), "take": lit(replay_lines)})
        log_lines = lines(events).select(
            "job_id", "added_at", "entry_id", "event_id", "event_time"
        )
        replayed = (
            paginate_latest_lines(page_requests, log_lines)
            .filter(col("pos") > 0)
            .withColumnRenamed("pos", "turn")
        )
    section = lit(REPLAY_ORDER.index(event_type)).alias("section")
    type_col = lit(event_type).alias("event_type")
    return replayed.select("call_id", section, "turn", type_col, "entry_id", "event_id")


def _first_live_arrivals(
    subscriptions: DataFrame, streams: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the first live event per subscription and event id, across all event types."""
    ids = union_streams(
        lambda event_type: streams[event_type].select(
            "job_id", "added_at", "entry_id", "event_id"
        ),
        streams,
    )
    first_arrivals = first_per_key(
        distinct_live_events(subscriptions, ids),
        _DELIVERY_KEY,
        "added_at",
        "event_type",
        "entry_id",
    )
    sort_cols = lit(_LIVE_PHASE_RANK).alias("section"), unix_micros("added_at").alias(
        "turn"
    )
    return first_arrivals.select(
        "call_id", *sort_cols, "event_type", "entry_id", "event_id"
    )


def _merge_replay_and_live(replayed: DataFrame, live: DataFrame) -> DataFrame:
    """Return all replayed rows plus live rows whose ids were not replayed. A full join scans each input once."""
    is_replayed = col("replayed.section").isNotNull()

    def prefer_replayed(name: str) -> Column:
        return (
            when(is_replayed, col(f"replayed.{name}"))
            .otherwise(col(f"live.{name}"))
            .alias(name)
        )

    joined = replayed.alias("replayed").join(live.alias("live"), _DELIVERY_KEY, "full")
    return joined.select(
        *_DELIVERY_KEY,
        *map(prefer_replayed, ("section", "turn", "event_type", "entry_id")),
    )


def _render_events(
    deliveries: DataFrame, streams: Mapping[str, DataFrame], render: Renderer
) -> DataFrame:
    """Number each call's event ids in delivery order, then join the rendered payloads to keep them out of the sort."""

    def render_payloads(event_type: str) -> DataFrame:
        replay_payload = (
            render(event_type, True)
            if event_type == STATUS
            else lit(None).cast("string")
        )
        payload_cols = replay_payload.alias("as_replayed"), render(
            event_type, False
        ).alias("shown")
        return streams[event_type].select(
            "entry_id", "job_id", "added_at", "event_time", *payload_cols
        )

    with_type_rank = materialize(deliveries.withColumn("type_rank", _type_rank()))
    sequenced = numbered(
        with_type_rank, ["call_id"], ["section", "turn", "type_rank", "entry_id"]
    )
    is_live = col("section") == _LIVE_PHASE_RANK
    phase = when(is_live, "live").otherwise("replay").alias("phase")
    payload = coalesce(when(~is_live, col("as_replayed")), "shown").alias("shown")
    return skew_join(
        sequenced, union_streams(render_payloads, streams), ["event_type", "entry_id"]
    ).select(
        "call_id",
        "pos",
        phase,
        "event_type",
        "entry_id",
        "event_id",
        "event_time",
        payload,
        "job_id",
        "added_at",
    )


def build_timelines(
    subscriptions: DataFrame,
    streams: Mapping[str, DataFrame],
    render: Renderer,
    replay_lines: int = REPLAY_LINES,
) -> DataFrame:
    """Return all events delivered to each subscription, numbered by `pos`, with the rendered payload in `shown`.

    The 'replay' phase contains the latest step statuses, the workflow history and the last log lines as
    of `read_at`. The 'live' phase follows. A subscriber is registered before its history is read, so
    the phases overlap; live events whose id was already delivered are dropped. Each stream is read once.
    """

    def get_calls(event_type: str) -> DataFrame:
        return subscriptions.filter(col("endpoint").isin(event_type, ALL)).select(
            "call_id", "job_id", "read_at"
        )

    def load_subscribed_events(event_type: str) -> DataFrame:
        events = streams[event_type]
        # Don't filter workflow events by job: the first occurrence of an id may belong to another job.
        return materialize(
            events
            if event_type == WORKFLOW
            else semi_join(events, get_calls(event_type), ["job_id"])
        )

    def replay_history(event_type: str) -> DataFrame:
        return _replay(
            get_calls(event_type), event_type, materialized[event_type], replay_lines
        )

    spark = subscriptions.sparkSession
    materialized = dict(
        zip(streams, map_concurrently(spark, load_subscribed_events, streams))
    )
    live, *replays = run_concurrently(
        spark,
        lambda: _first_live_arrivals(subscriptions, materialized),
        *(partial(replay_history, name) for name in streams),
    )
    return _render_events(
        _merge_replay_and_live(union_all(replays), live), materialized, render
    )


def extend_timelines(
    subscriptions: DataFrame,
    streams: Mapping[str, DataFrame],
    render: Renderer,
    delivered: DataFrame,
) -> DataFrame:
    """Return the rows to append to `build_timelines` output, given events that arrived after all `delivered` rows."""
    new_rows = _render_events(
        _first_live_arrivals(subscriptions, streams).join(
            delivered, _DELIVERY_KEY, "left_anti"
        ),
        streams,
        render,
    )
    delivered_counts = delivered.groupBy("call_id").agg(F.max("pos").alias("sent"))
    with_offsets = skew_join(new_rows, delivered_counts, ["call_id"], "left")
    return with_offsets.withColumn("pos", col("pos") + zero_if_null("sent")).drop(
        "sent"
    )
