"""Jobs that apply stream events to the warehouse, on first delivery or during recovery."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, greatest, lit, when

from jobtrail.model import LOGS, STATUS
from jobtrail.operators import flushing, recovery
from jobtrail.operators.events import (
    build_confirmations,
    filter_reports,
    build_status_rows,
)
from jobtrail.operators.recovery import RecoveryPolicy
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, anti_join, skew_join
from jobtrail.skew.ordered import running_max, running
from jobtrail.sources.payloads import decode_events, encode_event, parse_entries
from jobtrail.sources.warehouse import Warehouse

# The `part` value that marks a replayed dead letter. The entry's `seq` holds the dead letter's `origin_id`.
REPLAYED = -1


def apply_statuses(store: Warehouse, status_events: DataFrame) -> None:
    """Upsert the latest report per step, then publish confirmations for all terminal reports, including stale ones."""
    store.job_status.upsert(build_status_rows(status_events))
    store.stream(STATUS).publish(build_confirmations(status_events))


def apply_logs(store: Warehouse, log_events: DataFrame) -> None:
    """Index the log lines, then mark closed logs as flushed. Markers are written last because they unblock cleanup."""
    store.log_index.add(log_events)
    store.flush_markers.upsert(flushing.build_flush_markers(log_events.filter("eos")))


def make_log_handler_with_outage(
    start: datetime, end: datetime
) -> Callable[[Warehouse, DataFrame], None]:
    """Wrap `apply_logs` to reject batches with entries added in [start, end), for maintenance or outage testing."""

    def handle_logs(store: Warehouse, log_events: DataFrame) -> None:
        if not log_events.filter(
            (col("added_at") >= lit(start)) & (col("added_at") < lit(end))
        ).isEmpty():
            raise OSError("the log index is closed")
        apply_logs(store, log_events)

    return handle_logs


def _reapply_statuses(store: Warehouse, status_events: DataFrame) -> None:
    """Apply events like `apply_statuses`, but skip confirmations already published by an earlier delivery."""
    store.job_status.upsert(build_status_rows(status_events))
    stream = store.stream(STATUS)
    confirmations = materialize(
        build_confirmations(status_events).withColumn("data", encode_event(STATUS))
    )
    stream.publish(stream.absent(confirmations, ["seq", "data"], rising="seq"))


_HANDLERS = {STATUS: _reapply_statuses, LOGS: apply_logs}


def quarantine_due(
    store: Warehouse,
    entries: DataFrame,
    pending: DataFrame,
    event_type: str,
    now: datetime,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> None:
    """Copy the entries that are due for quarantine to the stream's dead-letter table."""
    due_entries = recovery.due_for_quarantine(entries, pending, event_type, policy)
    dead_letters = recovery.as_dead_letters(
        parse_entries(due_entries, event_type), event_type, col("reason"), lit(now)
    )
    store.dead_letters(event_type).append_absent(
        dead_letters, ["origin_id"], rising="origin_id"
    )


def quarantine_exhausted(
    store: Warehouse, decisions: DataFrame, event_type: str, now: datetime
) -> None:
    """Append entries that exhausted their retries to the dead-letter table, skipping those already present."""
    exhausted = decisions.filter(col("outcome") == recovery.DEAD_LETTER)
    dead_letters = recovery.as_dead_letters(
        exhausted, event_type, lit(recovery.EXHAUSTED), lit(now)
    )
    store.dead_letters(event_type).append_absent(
        dead_letters, ["origin_id"], rising="origin_id"
    )


def commit_recovery_pass(
    store: Warehouse, decisions: DataFrame, event_type: str, now: datetime
) -> None:
    """Quarantine exhausted entries, then update only the ledger rows covered by `decisions`."""
    quarantine_exhausted(store, decisions, event_type, now)
    store.pending(event_type).upsert(
        recovery.update_ledger(decisions, now), delete_if=~col("still_pending")
    )


def _apply_recovery_decisions(
    store: Warehouse, decisions: DataFrame, event_type: str, now: datetime
) -> DataFrame:
    """Apply recovery decisions. The ledger is updated last, so a failed write leaves its entries pending."""
    decisions = materialize(decisions)
    # Markers and confirmations use the redelivery time, not the entry's original arrival time.
    redelivered = (
        decisions.filter("applied")
        .dropDuplicates(["entry_id"])
        .withColumn("added_at", lit(now))
    )
    _HANDLERS[event_type](store, redelivered)
    commit_recovery_pass(store, decisions, event_type, now)
    return decisions


def reclaim(
    store: Warehouse,
    entries: DataFrame,
    pending: DataFrame,
    event_type: str,
    now: datetime,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Redeliver a stream's idle pending entries, quarantine exhausted ones, and update the ledger."""
    return _apply_recovery_decisions(
        store, recovery.reclaim(pending, entries, event_type, policy), event_type, now
    )


def drain(
    store: Warehouse,
    entries: DataFrame,
    pending: DataFrame,
    event_type: str,
    now: datetime,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Process a stream's entire backlog regardless of idle time, leaving its ledger empty."""
    return _apply_recovery_decisions(
        store, recovery.drain(pending, entries, event_type, policy), event_type, now
    )


def load_ledger(
    store: Warehouse, pending: DataFrame, event_type: str, as_of: datetime
) -> None:
    """Import a stream's pending rows into the ledger once, with idle times measured at `as_of`."""
    ledger_rows = pending.filter(col("event_type") == event_type).withColumn(
        "as_of", lit(as_of)
    )
    store.for_batch("load").pending(event_type).upsert(ledger_rows)


def _classify_status_effects(store: Warehouse, events: DataFrame) -> DataFrame:
    """Add an `effect` column describing how each event changes job_status when applied in `entry_id` order."""
    reports = filter_reports(events).select(*STEP_KEY, "entry_id", "event_time")
    existing = store.job_status.lookup(reports).select(*STEP_KEY, "updated_at")
    ordered = running(
        reports, STEP_KEY, ["entry_id"], newest=running_max(col("event_time")).before
    )
    latest_time = greatest("updated_at", "newest")
    effect = (
        when(latest_time.isNull(), "inserted")
        .when(col("event_time") > latest_time, "updated")
        .otherwise("stale")
    )
    effects = skew_join(ordered, existing, STEP_KEY, "left").select(
        "entry_id", effect.alias("effect")
    )
    return events.join(effects, "entry_id", "left").fillna("ignored", ["effect"])


def replay_dead_letters(store: Warehouse, event_type: str) -> DataFrame:
    """Republish a stream's valid dead letters as their original events and delete them from the dead-letter table.

    Returns the events with their original `entry_id` and the `effect` that consuming each would have on the
    current tables. Replays are deduplicated against the stream, so a rerun does not publish them twice.
    """
    dead_letter_table = store.dead_letters(event_type)
    stream = store.stream(event_type)
    entries = (
        dead_letter_table.read()
        .filter("replayable")
        .select(col("origin_id").alias("entry_id"), "added_at", "data")
    )
    events = materialize(decode_events(entries, event_type))
    if event_type == STATUS:
        events = materialize(_classify_status_effects(store, events))
    else:
        events = events.withColumn(
            "effect", when(col("eos"), recovery.MARKED).otherwise(recovery.INDEXED)
        )
    envelope = {
        "added_at": current_timestamp(),
        "seq": col("entry_id"),
        "part": lit(REPLAYED),
    }
    stream.publish(
        stream.absent(events.withColumns(envelope), ["seq", "part"], rising="seq")
    )
    dead_letter_table.rewrite(
        lambda df: anti_join(
            df, events.withColumnRenamed("entry_id", "origin_id"), ["origin_id"]
        )
    )
    return events
