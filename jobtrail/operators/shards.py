"""Position tracking, metrics, trimming and resharding for stream shards.

The operators accept entries from one or more streams, identified by `event_type`. A stream has only
a few shards, so the operators avoid sorting a whole shard in a single task.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from jobtrail.functions.ids import shard_of, stream_name
from jobtrail.model import ACKED_EVENT_TYPES, EVENT_TYPES, NUM_SHARDS
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import zero_if_null, skew_join, union_all
from jobtrail.skew.ordered import numbered

SHARD_KEY = ["event_type", "shard"]


def union_streams(
    load_stream: Callable[[str], DataFrame], event_types: Iterable[str] = EVENT_TYPES
) -> DataFrame:
    """Union multiple streams into one DataFrame, tagging each row with its `event_type`."""
    return union_all(
        load_stream(event_type).withColumn("event_type", lit(event_type))
        for event_type in event_types
    )


def _all_shards(
    spark: SparkSession, event_types: Sequence[str], shards: int
) -> DataFrame:
    return spark.range(shards, numPartitions=1).select(
        explode(lit(list(event_types))).alias("event_type"),
        col("id").cast("int").alias("shard"),
    )


def metrics(
    entries: DataFrame,
    pending: DataFrame,
    dead_letters: DataFrame,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Count entries and pending entries per status and log shard (even if empty), and dead letters per stream."""
    entry_counts = entries.groupBy(*SHARD_KEY).agg(count("*").alias("entries"))
    pending_counts = pending.groupBy(*SHARD_KEY).agg(count("*").alias("pending"))
    dead_letter_counts = dead_letters.groupBy("event_type").agg(
        count("*").alias("dead")
    )
    all_shards = _all_shards(
        pending.sparkSession, ACKED_EVENT_TYPES, shards
    ).withColumn("listed", lit(True))
    sums = (
        zero_if_null(F.sum(name)).alias(name) for name in ("entries", "pending", "dead")
    )
    return (
        union_all([all_shards, entry_counts, pending_counts, dead_letter_counts])
        .groupBy(*SHARD_KEY)
        .agg(*sums, bool_or("listed").alias("listed"))
        .withColumn(
            "dead_letters", F.sum("dead").over(Window.partitionBy("event_type"))
        )
        .filter("listed")
        .select(
            *SHARD_KEY,
            stream_name(*SHARD_KEY).alias("stream_name"),
            "entries",
            "pending",
            "dead_letters"
        )
    )


def high_water(
    entries: DataFrame,
    pending: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Return each shard's high-water mark, oldest pending position and lag (entries at or after that position)."""
    oldest_pending = pending.groupBy(*SHARD_KEY).agg(
        F.min("entry_id").alias("oldest_pending")
    )
    # Safe to broadcast: one row per shard, regardless of stream size.
    all_shards = _all_shards(entries.sparkSession, event_types, shards).join(
        oldest_pending, SHARD_KEY, "left"
    )
    is_in_backlog = col("entry_id") >= col("oldest_pending")
    shard_stats = (
        entries.join(broadcast(all_shards), SHARD_KEY)
        .groupBy(*SHARD_KEY)
        .agg(F.max("entry_id").alias("newest"), count_if(is_in_backlog).alias("behind"))
    )
    return all_shards.join(shard_stats, SHARD_KEY, "left").select(
        *SHARD_KEY,
        zero_if_null("newest").alias("high_water"),
        "oldest_pending",
        zero_if_null("behind").alias("behind")
    )


def positions(entries: DataFrame) -> DataFrame:
    """Return the maximum `entry_id` of each non-empty shard as `position`."""
    return entries.groupBy(*SHARD_KEY).agg(F.max("entry_id").alias("position"))


def with_positions(entries: DataFrame, shard_positions: DataFrame) -> DataFrame:
    """Add each entry's shard `position`, or null. Positions (one per shard) are broadcast to avoid a shuffle."""
    return entries.join(broadcast(shard_positions), SHARD_KEY, "left")


def filter_after_positions(entries: DataFrame, shard_positions: DataFrame) -> DataFrame:
    """Return entries strictly after their shard's `position`. Shards without a position keep all entries."""
    position = col("position")
    return with_positions(entries, shard_positions).filter(
        position.isNull() | (col("entry_id") > position)
    )


def cap_for_event_type(caps: Mapping[str, int]) -> Column:
    """Look up the shard length cap for a row's `event_type`."""
    return map_from_arrays(lit(list(caps)), lit(list(caps.values())))[
        col("event_type")
    ].cast("long")


def compute_trim_positions(entries: DataFrame, caps: Mapping[str, int]) -> DataFrame:
    """Return the `position` of the newest entry to trim from each shard longer than `caps[event_type]`.

    Only the entry ids of oversized shards are ranked. Payloads are excluded from the sort.
    """
    cap = cap_for_event_type(caps)
    oversized_shards = materialize(
        entries.groupBy(*SHARD_KEY).count().filter(col("count") > cap)
    )
    entry_ids = skew_join(
        entries.select(*SHARD_KEY, "entry_id"), oversized_shards, SHARD_KEY, "left_semi"
    )
    return materialize(
        positions(
            numbered(entry_ids, SHARD_KEY, ["entry_id"], descending=True).filter(
                col("pos") == cap + 1
            )
        )
    )


def trim(entries: DataFrame, caps: Mapping[str, int]) -> DataFrame:
    """Keep the newest `caps[event_type]` entries of each shard."""
    return filter_after_positions(entries, compute_trim_positions(entries, caps)).drop(
        "position"
    )


def assign_new_shard_positions(events: DataFrame, old_shard_count: int) -> DataFrame:
    """Assign each event a `pos` within its `new_shard`, and flag it as `misrouted` if its old shard was wrong."""
    ranked = numbered(
        events, ["event_type", "new_shard"], ["entry_id"]
    ).withColumnRenamed("shard", "old_shard")
    return ranked.withColumn(
        "misrouted", col("old_shard") != shard_of("job_id", old_shard_count)
    )
