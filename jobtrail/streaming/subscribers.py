"""Serve subscriptions from the warehouse streams: replay a job's history, then deliver its live events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobtrail.concurrency import run_concurrently
from jobtrail.functions.statuses import is_confirmation
from jobtrail.functions.times import SECOND, add_micros
from jobtrail.model import EVENT_TYPES, LOGS
from jobtrail.operators.shards import union_streams
from jobtrail.operators.subscriptions import (
    ALL,
    extend_timelines,
    headline,
    build_timelines,
)
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import semi_join, skew_join
from jobtrail.sources.payloads import decode_events
from jobtrail.sources.tables import KeyedTable
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

_JOB_KEY = ["job_id"]
_CALL_SCHEMA = "call_id bigint, job_id string, endpoint string, opened_at timestamp, read_at timestamp, closed_at timestamp"
_EVENT_SCHEMA = """
    event_type string, seq bigint, part int, added_at timestamp, event_id string, event_time timestamp,
    job_id string, job_type string, status string, source string, current_step string, line string, eos boolean"""


def get_served_events_table(store: Warehouse) -> KeyedTable:
    """Return the table of events delivered by `serve`, keyed by subscription and delivery position."""
    schema = """
        call_id bigint, pos bigint, job_id string, phase string, event_type string, event_id string,
        event_time timestamp, added_at timestamp, shown string"""
    return store.keyed_table("subscribers/deliveries", schema, ["call_id", "pos"])


def build_submitter_subscriptions(
    requests: DataFrame, open_delay_seconds: int = 30, read_delay_seconds: int = 2
) -> DataFrame:
    """Build one open-ended subscription per request, covering all events of its job."""
    opened_at = add_micros("received_at", open_delay_seconds * SECOND)
    return requests.select(
        col("request_id").alias("call_id"),
        "job_id",
        lit(ALL).alias("endpoint"),
        opened_at.alias("opened_at"),
        add_micros(opened_at, read_delay_seconds * SECOND).alias("read_at"),
        lit(None).cast("timestamp").alias("closed_at"),
    )


def _read_published_events(store: Warehouse) -> DataFrame:
    """Read the three event streams, with `seq` and `part` ordering each stream regardless of publish time.

    A confirmation sorts directly after its report, and buffered log output keeps the position of its chunk.
    """
    events = union_streams(
        lambda event_type: decode_events(store.stream(event_type).stream(), event_type)
    )
    uses_source_order = (col("event_type") == LOGS) | is_confirmation(col("status"))
    order_columns = {
        "seq": when(uses_source_order, col("seq")).otherwise(col("entry_id")),
        "part": when(uses_source_order, col("part")).otherwise(-1),
    }
    return events.withColumns(order_columns).select(
        *StructType.fromDDL(_EVENT_SCHEMA).names
    )


def _assign_entry_ids(events: DataFrame) -> DataFrame:
    """Add an `entry_id` that increases in stream order. Events from two runtimes are merged by arrival time.

    The ids are not deterministic across reads, so read the result only once.
    """
    sort_keys = [
        when(col("source").isNotNull(), col("added_at")),
        "source",
        "seq",
        "part",
    ]
    sorted_events = events.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_events.withColumn("entry_id", monotonically_increasing_id())


def _split_by_event_type(events: DataFrame) -> dict[str, DataFrame]:
    return {
        event_type: events.filter(col("event_type") == event_type)
        for event_type in EVENT_TYPES
    }


def _build_full_timelines(calls: DataFrame, events: DataFrame) -> DataFrame:
    return build_timelines(
        calls,
        {
            event_type: _assign_entry_ids(df)
            for event_type, df in _split_by_event_type(events).items()
        },
        headline,
    )


def _serve_batch(store: Warehouse, calls: DataFrame, events: DataFrame) -> None:
    deliveries = get_served_events_table(store)
    subscriptions = store.table(
        "subscribers/subscriptions", _CALL_SCHEMA, lookup_by="job_id"
    )
    history = store.table("subscribers/history", _EVENT_SCHEMA, lookup_by="job_id")
    if not (subscriptions.version() or history.version()):
        deliveries.upsert(_build_full_timelines(calls, events))
    else:
        earliest_arrivals = events.groupBy("job_id").agg(
            F.min("added_at").alias("news_from")
        )
        affected_calls = skew_join(
            subscriptions.lookup(events, _JOB_KEY), earliest_arrivals, _JOB_KEY
        )
        delivered_events = materialize(deliveries.lookup(affected_calls, ["call_id"]))
        high_water_marks = delivered_events.groupBy("call_id").agg(
            F.max("added_at").alias("reached")
        )
        is_late = col("news_from") <= greatest("read_at", "reached")
        affected_calls = materialize(
            affected_calls.join(high_water_marks, "call_id", "left").select(
                *calls.columns, is_late.alias("late")
            )
        )
        calls_to_rebuild = calls.unionByName(affected_calls.filter("late").drop("late"))
        full_timelines = _build_full_timelines(
            calls_to_rebuild,
            events.unionByName(materialize(history.lookup(calls_to_rebuild, _JOB_KEY))),
        )
        appended_events = extend_timelines(
            affected_calls.filter("NOT late"),
            _split_by_event_type(materialize(_assign_entry_ids(events))),
            headline,
            delivered_events,
        )
        deliveries.revise(
            semi_join(delivered_events, calls_to_rebuild, ["call_id"]),
            full_timelines.unionByName(appended_events),
        )
    run_concurrently(
        store.spark, lambda: subscriptions.append(calls), lambda: history.append(events)
    )


def serve(
    subscriptions: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the served events table for a stream of subscriptions, following `subscriptions.build_timelines`.

    New events are appended to their job's timelines. The streams are published independently, so events may
    arrive out of order; when a late event belongs in the middle of a timeline, that timeline is rebuilt.
    """
    return runner.start(
        store,
        "subscribers",
        _serve_batch,
        every,
        calls=subscriptions,
        events=_read_published_events(store),
    )
