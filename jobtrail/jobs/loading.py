"""Batch loads of events into the typed archive and the job_status table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from jobtrail.concurrency import run_concurrently
from jobtrail.operators.events import build_status_rows
from jobtrail.operators.recovery import invalid_as_dead_letters
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY
from jobtrail.sources.payloads import (
    EVENT_FORMATS,
    parse_entries,
    filter_valid_events,
    drop_valid_payloads,
)
from jobtrail.sources.tables import Table
from jobtrail.sources.warehouse import Warehouse


def event_archive(store: Warehouse, event_type: str) -> Table:
    """Return the archive table for a stream's decoded events."""
    fields = EVENT_FORMATS[event_type].schema
    schema = f"entry_id bigint, shard int, event_id string, {fields}, event_time timestamp, added_at timestamp"
    return store.table(f"archive/{event_type}", schema)


def quarantine_invalid(store: Warehouse, parsed: DataFrame, event_type: str) -> None:
    """Append invalid entries to the dead-letter table with their payload and rejection reason."""
    dead_letters = invalid_as_dead_letters(parsed, event_type)
    store.dead_letters(event_type).append_absent(
        dead_letters, ["origin_id"], rising="origin_id"
    )


def archive_events(store: Warehouse, entries: DataFrame, event_type: str) -> None:
    """Decode entries into the `event_archive`, so downstream jobs read typed columns instead of JSON."""
    parsed = materialize(drop_valid_payloads(parse_entries(entries, event_type)))
    run_concurrently(
        store.spark,
        lambda: quarantine_invalid(store, parsed, event_type),
        lambda: event_archive(store, event_type).append_absent(
            filter_valid_events(parsed), ["entry_id"], rising="entry_id"
        ),
    )


def merge_reports(store: Warehouse, status_events: DataFrame) -> DataFrame:
    """Upsert reports into job_status and return the `change` and `old_status` for each reported step.

    Only existing rows for these steps are read, and only new or changed rows are written.
    """
    incoming = materialize(build_status_rows(status_events))
    existing = store.job_status.lookup(incoming).select(
        *STEP_KEY,
        col("status").alias("old_status"),
        col("updated_at").alias("old_time"),
    )
    change = (
        when(col("old_time").isNull(), "inserted")
        .when(col("updated_at") > col("old_time"), "updated")
        .otherwise("stale")
    )
    classified = materialize(
        incoming.join(existing, STEP_KEY, "left").withColumn("change", change)
    )
    store.job_status.upsert(classified.filter(col("change") != "stale"))
    return classified.select(*STEP_KEY, "change", "old_status")
