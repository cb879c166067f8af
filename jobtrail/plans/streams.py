"""Stream operations: metrics, pending entry recovery, offsets, trimming and resharding."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    max_by,
    regexp_replace,
    when,
)

from jobtrail.analytics import traffic
from jobtrail.concurrency import map_concurrently
from jobtrail.functions.ids import shard_of, stream_name
from jobtrail.jobs import delivery, maintenance
from jobtrail.model import (
    ACKED_EVENT_TYPES,
    DEAD_LETTER_CAP,
    EVENT_TYPES,
    LOGS,
    SHARD_CAPS,
    STATUS,
)
from jobtrail.operators import recovery, shards
from jobtrail.operators.shards import SHARD_KEY, union_streams
from jobtrail.plans.moments import LAST_MONTH, NOW
from jobtrail.skew.keyed import STEP_KEY, union_all
from jobtrail.sources.payloads import parse_entries
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import dispatch, handlers
from jobtrail.streaming.consumers import consume_logs, consume_statuses
from jobtrail.streaming.runner import await_queries

TRIM_SETTINGS = {"default": SHARD_CAPS, "tight": dict.fromkeys(EVENT_TYPES, 200)}
DEAD_LETTER_CAPS = {"default": DEAD_LETTER_CAP, "tight": 200}


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries, pending entries and dead letters per shard of the status and log streams."""
    data = Telemetry(spark, folder)
    pending = data.table("pending_entries")
    to_quarantine = union_streams(
        lambda event_type: recovery.due_for_quarantine(
            data.entries(event_type), pending, event_type
        ),
        ACKED_EVENT_TYPES,
    )
    return shards.metrics(
        union_streams(data.entries, ACKED_EVENT_TYPES), pending, to_quarantine
    )


def shard_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's high-water mark and the lag of its oldest unacknowledged entry."""
    data = Telemetry(spark, folder)
    return shards.high_water(union_streams(data.entries), data.table("pending_entries"))


def shard_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five jobs by volume in each shard of the log stream."""
    return traffic.get_top_jobs_by_shard(
        parse_entries(Telemetry(spark, folder).entries(LOGS), LOGS)
    )


def payload_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, duplicate and new entries per stream and day."""
    data = Telemetry(spark, folder)
    return traffic.compute_daily_payload_quality(
        union_streams(
            lambda event_type: parse_entries(data.entries(event_type), event_type)
        )
    )


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion lag per stream and day."""
    return traffic.compute_daily_ingest_lag(
        union_streams(Telemetry(spark, folder).events)
    )


def pending_sweep_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the idle pending entries that each shard's next recovery sweep would claim."""
    return recovery.select_sweep_batch(
        Telemetry(spark, folder).table("pending_entries")
    )


def _quarantine(
    data: Telemetry, store: Warehouse, event_type: str, now: datetime
) -> None:
    delivery.quarantine_due(
        store, data.entries(event_type), data.table("pending_entries"), event_type, now
    )


def dead_letters(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Quarantine all eligible status and log entries and return the resulting dead letters."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    map_concurrently(
        spark,
        lambda event_type: _quarantine(data, store, event_type, now),
        ACKED_EVENT_TYPES,
    )
    dlq_entries = union_streams(
        lambda event_type: store.dead_letters(event_type).read(), ACKED_EVENT_TYPES
    )
    entry_id = col("origin_id").alias("entry_id")
    return dlq_entries.select(
        "event_type",
        entry_id,
        "origin_stream",
        "reason",
        "data",
        "replayable",
        "dead_at",
    )


def dead_letter_replay(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Replay valid dead letters to their streams and return the effect of each. Invalid ones are marked 'kept'."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)

    def replay_dlq(event_type: str) -> DataFrame:
        stream = store.stream(event_type)
        consume = consume_statuses if event_type == STATUS else consume_logs
        _quarantine(data, store, event_type, now)
        dlq_ids = (
            store.dead_letters(event_type)
            .read()
            .select(col("origin_id").alias("entry_id"))
        )
        stream.load(data.entries(event_type).join(dlq_ids, "entry_id", "left_anti"))
        await_queries(consume(stream.entry_stream(), store))
        events = delivery.replay_dead_letters(store, event_type).select(
            "entry_id", "effect", "event_id", *STEP_KEY
        )
        await_queries(consume(stream.entry_stream(), store))
        return dlq_ids.join(events, "entry_id", "left").select(
            lit(event_type).alias("event_type"), "*"
        )

    replay_results = union_all(
        map_concurrently(spark, replay_dlq, ACKED_EVENT_TYPES)
    ).fillna("kept", ["effect"])
    return replay_results.withColumn("shard", shard_of("job_id", store.shards))


def _run_reclaim(
    spark: SparkSession, folder: str, event_type: str, now: datetime
) -> DataFrame:
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    outcomes = delivery.reclaim(
        store, data.entries(event_type), data.table("pending_entries"), event_type, now
    )
    applied_event_columns = (
        when(col("applied"), col(name)).alias(name) for name in ("event_id", *STEP_KEY)
    )
    shard = col("ledger_shard").alias("shard")
    return outcomes.select(
        "entry_id",
        shard,
        "outcome",
        "deliveries",
        "still_pending",
        *applied_event_columns,
    )


def status_reclaimer(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run one recovery pass and return the outcome of each pending status entry."""
    return _run_reclaim(spark, folder, STATUS, now).drop(*STEP_KEY)


def log_reclaimer(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Run one recovery pass and return the outcome of each pending log entry."""
    return _run_reclaim(spark, folder, LOGS, now).drop("still_pending")


def pending_drain(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Run recovery until the backlog is empty and return the final outcome of each pending entry."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    pending = data.table("pending_entries")
    drained = map_concurrently(
        spark,
        lambda event_type: delivery.drain(
            store, data.entries(event_type), pending, event_type, now
        ),
        ACKED_EVENT_TYPES,
    )
    return (
        union_all(drained)
        .withColumnsRenamed({"outcome": "fate", "passes": "round_no"})
        .select("event_type", "entry_id", "fate", "round_no", "deliveries")
    )


def _run_handler(data: Telemetry, handler: handlers.Handler) -> Warehouse:
    store = Warehouse.temporary(data.spark)
    delivery.load_ledger(store, data.table("pending_entries"), STATUS, NOW)
    await_queries(
        handlers.deliver_to_handler(data.entry_stream(STATUS), store, "main", handler)
    )
    return store


def handler_retry_delivery(
    spark: SparkSession, folder: str, handler: handlers.Handler | None = None
) -> DataFrame:
    """Return the delivery outcome of each status entry not already pending. The default handler defers 'undefined'."""
    store = _run_handler(
        Telemetry(spark, folder), handler or handlers.make_defer_undefined_handler()
    )
    return handlers.get_handled_entries_table(store, "main").read()


def handler_redelivery(
    spark: SparkSession, folder: str, handler: handlers.Handler | None = None
) -> DataFrame:
    """Drain pending status entries, including the handler's own failures, and return the final outcome of each."""
    data = Telemetry(spark, folder)
    handler = handler or handlers.make_defer_undefined_handler()
    sweeps = handlers.drain_to_handler(
        data.entries(STATUS), _run_handler(data, handler), "main", handler, NOW
    )
    origin = when(
        col("consumer").startswith(handlers.CONSUMER_PREFIX), "consumer"
    ).otherwise("earlier")
    error_message = when(
        col("applied"), regexp_replace("error", r"^\w+: ", "")
    ).otherwise("invalid")
    return sweeps.groupBy(
        "entry_id", col("ledger_shard").alias("shard"), origin.alias("origin")
    ).agg(
        max_by("outcome", "sweep_no").alias("fate"),
        F.max("sweep_no").alias("sweep_no"),
        F.max("deliveries").alias("deliveries"),
        max_by(error_message, when(col("error").isNotNull(), col("sweep_no"))).alias(
            "last_error"
        ),
    )


def resume_after_offsets(
    spark: SparkSession, folder: str, cut: datetime = LAST_MONTH
) -> DataFrame:
    """Return the entries read when resuming from each shard's offset as of `cut`."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    dispatch.pin(
        store,
        dispatch.TAIL,
        union_streams(data.entries).filter(col("added_at") < lit(cut)),
    )
    await_queries(dispatch.tail(data, store))
    entries = dispatch.get_tailed_entries_table(store).read()
    return entries.select(
        "event_type", "entry_id", "shard", "start_after", "event_id", "job_id"
    )


def reshard_streams(
    spark: SparkSession, folder: str, new_shards: int = 12
) -> DataFrame:
    """Reshard all three streams into `new_shards` shards and return each event's new shard and position."""
    data = Telemetry(spark, folder)
    streams = {event_type: data.entries(event_type) for event_type in EVENT_TYPES}
    resharded = maintenance.reshard_streams(
        Warehouse.temporary(spark), streams, new_shards
    ).read()
    new_stream_name = stream_name("event_type", "new_shard").alias("stream_name")
    return resharded.select(
        "event_type",
        "entry_id",
        "job_id",
        "old_shard",
        "new_shard",
        new_stream_name,
        "pos",
        "misrouted",
    )


def stream_trim(
    spark: SparkSession,
    folder: str,
    settings: Mapping[str, Mapping[str, int]] = TRIM_SETTINGS,
) -> DataFrame:
    """Trim the streams with each set of caps in `settings` and summarize the retained entries per shard."""
    store = Warehouse.temporary(spark)
    entries = union_streams(Telemetry(spark, folder).entries)

    def trim_and_summarize(setting: str) -> DataFrame:
        caps = settings[setting]
        trimmed = maintenance.write_trimmed_streams(
            store, entries, f"trimmed/{setting}", caps
        ).read()
        return trimmed.groupBy(
            lit(setting).alias("setting"),
            *SHARD_KEY,
            shards.cap_for_event_type(caps).alias("cap"),
        ).agg(
            count("*").alias("kept"),
            F.min("entry_id").alias("oldest_kept"),
            F.max("entry_id").alias("newest_kept"),
        )

    before = entries.groupBy(*SHARD_KEY).agg(count("*").alias("entries"))
    after = union_all(map_concurrently(spark, trim_and_summarize, settings))
    return after.join(before, SHARD_KEY).select(
        "setting", *SHARD_KEY, "cap", "entries", "kept", "oldest_kept", "newest_kept"
    )


def _stream_lengths(store: Warehouse) -> DataFrame:
    """Return the readable entry count, oldest entry ID and pending count per shard and dead-letter stream."""
    entries = union_streams(lambda event_type: store.stream(event_type).read())
    ledger = union_streams(
        lambda event_type: store.pending(event_type)
        .read()
        .select("entry_id", "consumer")
    )
    dlq_entries = union_streams(
        lambda event_type: store.dead_letters(event_type).read(), ACKED_EVENT_TYPES
    )
    dlq_columns = {
        "entry_id": col("origin_id"),
        "stream_name": format_string("stream:job-%s-dlq", "event_type"),
    }
    shard_entries = entries.join(ledger, ["event_type", "entry_id"], "left").withColumn(
        "stream_name", stream_name(*SHARD_KEY)
    )
    return (
        union_all([shard_entries, dlq_entries.withColumns(dlq_columns)])
        .groupBy("stream_name", *SHARD_KEY)
        .agg(
            count("*").alias("kept"),
            F.min("entry_id").alias("oldest_kept"),
            count("consumer").alias("pending"),
        )
    )


def store_caps(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Apply the default caps, then the tight caps, and count retained and orphaned entries per stream after each."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)

    def load_stream(event_type: str) -> None:
        store.stream(event_type).load(data.entries(event_type))
        delivery.load_ledger(store, data.table("pending_entries"), event_type, now)
        if event_type in ACKED_EVENT_TYPES:
            _quarantine(data, store, event_type, now)

    def trim_and_summarize(setting: str) -> DataFrame:
        shard_caps = TRIM_SETTINGS[setting]
        dlq_cap = DEAD_LETTER_CAPS[setting]
        maintenance.enforce_caps(store, shard_caps, dlq_cap)
        cap = when(col("shard").isNull(), dlq_cap).otherwise(
            shards.cap_for_event_type(shard_caps)
        )
        return _stream_lengths(store).withColumns({"setting": lit(setting), "cap": cap})

    map_concurrently(spark, load_stream, EVENT_TYPES)
    before = _stream_lengths(store).selectExpr(
        "stream_name", "kept AS entries", "pending AS were_pending"
    )
    after = union_all([trim_and_summarize(setting) for setting in TRIM_SETTINGS])
    return after.join(before, "stream_name").selectExpr(
        "setting",
        "stream_name",
        "cap",
        "entries",
        "kept",
        "oldest_kept",
        "were_pending - pending AS orphaned",
    )
