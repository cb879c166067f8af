"""Readers that consume all three streams from a stored position (offset) per shard."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from jobtrail.model import EVENT_TYPES
from jobtrail.operators.serving import get_endpoint_calls
from jobtrail.operators.shards import (
    SHARD_KEY,
    union_streams,
    filter_after_positions,
    positions,
    with_positions,
)
from jobtrail.operators.subscriptions import SUBSCRIPTION_ENDPOINTS, live_events
from jobtrail.scratch import materialize
from jobtrail.sources.payloads import is_valid, parse_entries
from jobtrail.sources.tables import KeyedTable, Table
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

TAIL = "tail"
DISPATCHER = "dispatcher"

_POSITIONS_SCHEMA = "event_type string, shard int, position bigint"
_ENTRY_SCHEMA = "event_type string, entry_id bigint, job_id string, event_id string, added_at timestamp, data string"


def pinned_positions(store: Warehouse, reader: str) -> Table:
    """Return the table of a reader's starting position in each shard."""
    return store.table(f"{reader}/pinned_positions", _POSITIONS_SCHEMA)


def get_positions_table(store: Warehouse, reader: str) -> KeyedTable:
    """Return the table of a reader's last consumed position in each shard."""
    return store.keyed_table(
        f"{reader}/positions", _POSITIONS_SCHEMA, SHARD_KEY, newest_by="position"
    )


def get_tailed_entries_table(store: Warehouse) -> Table:
    """Return the table of entries read by `tail`."""
    return store.table(
        f"{TAIL}/entries", f"{_ENTRY_SCHEMA}, shard int, start_after bigint"
    )


def deliveries(store: Warehouse) -> Table:
    """Return the table of events that `dispatch` has delivered to each subscription."""
    return store.table(f"{DISPATCHER}/deliveries", f"call_id bigint, {_ENTRY_SCHEMA}")


def pin(store: Warehouse, reader: str, past_entries: DataFrame) -> None:
    """Set a reader's starting positions to just after `past_entries`. Subsequent calls are no-ops.

    Resolving the latest position before each read would miss entries that reach an idle shard between reads.
    """
    batch_store = store.for_batch("pin")
    pinned_positions(batch_store, reader).append(positions(past_entries))
    get_positions_table(batch_store, reader).upsert(
        pinned_positions(store, reader).read()
    )


def _consume_from_positions(
    telemetry: Telemetry,
    store: Warehouse,
    reader: str,
    take: Callable[[Warehouse, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Pass the entries after the reader's positions to `take`. Invalid entries have null `job_id` and `event_id`."""

    def process_batch(store: Warehouse, **entries: DataFrame) -> None:
        positions_table = get_positions_table(store, reader)

        def get_unread_entries(event_type: str) -> DataFrame:
            unread_df = filter_after_positions(
                entries[event_type].withColumn("event_type", lit(event_type)),
                positions_table.read(),
            )
            id_cols = (
                when(is_valid(), col(name)).alias(name)
                for name in ("job_id", "event_id")
            )
            return parse_entries(unread_df, event_type).select(
                "entry_id", "added_at", "shard", "data", *id_cols
            )

        batch_df = materialize(union_streams(get_unread_entries))
        take(store, batch_df)
        positions_table.upsert(positions(batch_df))

    return runner.start(
        store,
        reader,
        process_batch,
        every,
        **{
            event_type: telemetry.entry_stream(event_type) for event_type in EVENT_TYPES
        },
    )


def tail(
    telemetry: Telemetry, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Copy every entry after the pinned positions to the table returned by `get_tailed_entries_table`."""

    def append_entries(store: Warehouse, entries: DataFrame) -> None:
        positioned_df = with_positions(entries, pinned_positions(store, TAIL).read())
        get_tailed_entries_table(store).append(
            positioned_df.withColumnRenamed("position", "start_after")
        )

    return _consume_from_positions(telemetry, store, TAIL, append_entries, every)


def dispatch(
    telemetry: Telemetry, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write one delivery row per event and matching open subscription."""

    def append_deliveries(store: Warehouse, entries: DataFrame) -> None:
        time_range = entries.agg(
            F.min(unix_micros("added_at")), F.max(unix_micros("added_at"))
        ).first()
        min_time, max_time = (
            timestamp_micros(lit(micros).cast("long")) for micros in time_range
        )
        is_open = (col("opened_at") < max_time) & (
            col("closed_at").isNull() | (col("closed_at") >= min_time)
        )
        subscriptions = get_endpoint_calls(
            telemetry.table("api_calls").filter(is_open), *SUBSCRIPTION_ENDPOINTS
        )
        deliveries(store).append(live_events(subscriptions, entries))

    return _consume_from_positions(
        telemetry, store, DISPATCHER, append_deliveries, every
    )
