"""Maintenance jobs: log retention, flush markers, the term index, and stream trimming and resharding."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from jobtrail.concurrency import map_concurrently
from jobtrail.functions.ids import shard_of
from jobtrail.functions.text import byte_count
from jobtrail.jobs.loading import quarantine_invalid
from jobtrail.lookups import get_stream_health
from jobtrail.model import DEAD_LETTER_CAP, LOG_RETENTION_DAYS, SHARD_CAPS
from jobtrail.operators import flushing, search, shards
from jobtrail.scratch import materialize
from jobtrail.skew.ordered import numbered
from jobtrail.sources.payloads import is_valid, parse_entries
from jobtrail.sources.schemas import ENTRY_SCHEMA
from jobtrail.sources.tables import Table
from jobtrail.sources.warehouse import Warehouse


def expire_logs(
    store: Warehouse, now: datetime, retention_days: int = LOG_RETENTION_DAYS
) -> DataFrame:
    """Remove lines older than `retention_days` from the index and return daily removed and retained totals."""
    removed = store.log_index.expire(now - timedelta(days=retention_days))
    removed_counts = removed.groupBy("log_date").agg(
        count("*").alias("removed_lines"),
        F.sum(byte_count("line")).alias("removed_bytes"),
    )
    retained_counts = (
        store.log_index.read().groupBy("log_date").agg(count("*").alias("kept_lines"))
    )
    return retained_counts.join(removed_counts, "log_date", "full").fillna(0)


def rebuild_flush_markers(
    store: Warehouse, log_events: DataFrame, workflow_events: DataFrame, now: datetime
) -> DataFrame:
    """Overwrite the flush marker table with the live markers, and return all markers with their state."""
    states = materialize(flushing.marker_states(log_events, workflow_events, now))
    store.flush_markers.replace(states.filter(col("state") == "live"))
    return states


def term_index(store: Warehouse) -> Table:
    """Return the inverted index table, sorted by term. Postings for a frequent term may span multiple files."""
    schema = "term string, entry_id bigint, job_id string, positions array<int>"
    return store.table("term_index", schema, sort_by=["term", "entry_id"])


def build_term_index(store: Warehouse, log_events: DataFrame) -> None:
    """Index the distinct log lines for `search.search_index`."""
    term_index(store).replace(materialize(search.build_postings(log_events)))


def write_trimmed_streams(
    store: Warehouse,
    entries: DataFrame,
    name: str,
    caps: Mapping[str, int] = SHARD_CAPS,
) -> Table:
    """Write the latest entries of each shard to the table `name`, partitioned by stream and shard."""
    trimmed = store.table(
        name, f"{ENTRY_SCHEMA}, event_type string", partition_by=shards.SHARD_KEY
    )
    trimmed.replace(shards.trim(entries, caps))
    return trimmed


def trim_dead_letters(
    store: Warehouse, event_type: str, cap: int = DEAD_LETTER_CAP
) -> None:
    """Retain only the latest `cap` dead letters of a stream. Ranking uses their ids rather than the full rows."""

    def keep_latest(dead_letters: DataFrame) -> DataFrame:
        ids = dead_letters.select(
            lit(event_type).alias("event_type"), "dead_at", "origin_id"
        )
        ranked = numbered(
            ids, ["event_type"], ["dead_at", "origin_id"], descending=True
        )
        return dead_letters.join(
            ranked.filter(col("pos") <= cap), "origin_id", "left_semi"
        )

    if store.dead_letters(event_type).read().count() > cap:
        store.dead_letters(event_type).rewrite(keep_latest)


def enforce_caps(
    store: Warehouse,
    caps: Mapping[str, int] = SHARD_CAPS,
    dead_letter_cap: int = DEAD_LETTER_CAP,
) -> list[str]:
    """Trim the stored streams and dead-letter tables, and return the folders that readers no longer need.

    Pending entries are also trimmed. Their rows remain in the ledger until a recovery pass drops them.
    """
    if min(caps.values()) < 1:
        raise ValueError(
            "a shard must keep its newest entry, from which the next ids follow"
        )

    def trim_stream(event_type: str) -> list[str]:
        stream = store.stream(event_type)
        stream.trim(
            shards.compute_trim_positions(
                stream.read().withColumn("event_type", lit(event_type)), caps
            )
        )
        trim_dead_letters(store, event_type, dead_letter_cap)
        return [
            *stream.retired_folders(),
            *store.dead_letters(event_type).retired_folders(),
        ]

    return [
        folder
        for folders in map_concurrently(store.spark, trim_stream, caps)
        for folder in folders
    ]


def metrics_table(store: Warehouse) -> Table:
    """Return the table of snapshots written by `record_metrics`."""
    schema = """
        occasion string, recorded_at timestamp, event_type string, shard int, stream_name string,
        entries bigint, pending bigint, dead_letters bigint"""
    return store.table("recorded_metrics", schema)


def record_metrics(store: Warehouse, snapshot_label: str) -> None:
    """Append a snapshot of each shard's depth, pending count and dead-letter count to the metrics table."""
    snapshot_columns = {
        "occasion": lit(snapshot_label),
        "recorded_at": current_timestamp(),
    }
    metrics_table(store).append(get_stream_health(store).withColumns(snapshot_columns))


def reshard_streams(
    store: Warehouse, streams: Mapping[str, DataFrame], new_shard_count: int
) -> Table:
    """Copy each stream's entries to a table partitioned into `new_shard_count` shards, with payloads unchanged.

    Invalid entries have no job id to route by and are written to the dead-letter table.
    """
    new_shard = shard_of("job_id", new_shard_count).alias("new_shard")

    def route_entries(event_type: str) -> DataFrame:
        parsed = parse_entries(streams[event_type], event_type)
        return parsed.select(
            "entry_id", "added_at", "shard", "data", "problem", "job_id", new_shard
        )

    entries = materialize(shards.union_streams(route_entries, streams))

    def quarantine_invalid_entries(event_type: str) -> None:
        quarantine_invalid(
            store, entries.filter(col("event_type") == event_type), event_type
        )

    map_concurrently(store.spark, quarantine_invalid_entries, streams)
    schema = """
        entry_id bigint, added_at timestamp, data string, job_id string, pos bigint, old_shard int,
        misrouted boolean, event_type string, new_shard int"""
    resharded = store.table(
        f"streams_of_{new_shard_count}",
        schema,
        partition_by=["event_type", "new_shard"],
    )
    resharded.replace(
        shards.assign_new_shard_positions(entries.filter(is_valid()), store.shards)
    )
    return resharded
