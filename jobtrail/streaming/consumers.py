"""Consumers that load the status and log streams into tables, and the status-driven orchestrator.

The consumers take a streaming DataFrame of raw entries, from `Telemetry.entry_stream` or from a
warehouse stream.
"""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from jobtrail.concurrency import run_concurrently
from jobtrail.functions.times import utc_day
from jobtrail.jobs import workflows
from jobtrail.jobs.delivery import apply_logs, apply_statuses
from jobtrail.jobs.loading import quarantine_invalid
from jobtrail.model import LOGS, STATUS
from jobtrail.operators.events import filter_terminal_reports
from jobtrail.operators.recovery import build_pending_rows
from jobtrail.skew.keyed import STEP_KEY
from jobtrail.sources.payloads import (
    decode_events,
    parse_entries,
    filter_valid_events,
    drop_valid_payloads,
)
from jobtrail.sources.tables import Table
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

_log = logging.getLogger(__name__)


def consume_statuses(
    entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep job_status up to date, confirm terminal reports and quarantine invalid entries.

    Consuming a confirmation is a no-op, so `entries` may be the same stream that confirmations are published to.
    """

    def process_batch(store: Warehouse, parsed: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: quarantine_invalid(store, parsed, STATUS),
            lambda: apply_statuses(store, filter_valid_events(parsed)),
        )

    parsed = drop_valid_payloads(parse_entries(entries, STATUS))
    return runner.start(store, "status_consumer", process_batch, every, parsed=parsed)


def consume_logs(
    entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the log index and the flush markers up to date. Invalid entries are dropped."""
    return runner.start(
        store,
        "log_consumer",
        apply_logs,
        every,
        log_events=decode_events(entries, LOGS),
    )


def _write_days_with_bisection(
    write: Callable[[Sequence[date]], None], days: Sequence[date]
) -> list[date]:
    """Write all days at once, bisecting the range on failure. Return the days that fail individually."""
    try:
        write(days)
    except (OSError, Py4JJavaError, PySparkException) as error:
        if len(days) > 1:
            split_index = len(days) // 2
            failed_days = _write_days_with_bisection(write, days[:split_index])
            # Outages tend to span consecutive days, so retry day by day instead of bisecting down to each one.
            while split_index < len(days) - 1 and days[split_index - 1] in failed_days:
                failed_days += _write_days_with_bisection(write, [days[split_index]])
                split_index += 1
            return failed_days + _write_days_with_bisection(write, days[split_index:])
        _log.warning("the log entries of %s stay pending: %s", days[0], error)
        return list(days)
    return []


def consume_logs_fault_tolerant(
    entries: DataFrame,
    store: Warehouse,
    write: Callable[[Warehouse, DataFrame], None] = apply_logs,
    every: str | None = None,
) -> StreamingQuery:
    """Like `consume_logs`, but record events whose `write` fails in the pending ledger and keep consuming.

    A failing batch that spans several arrival dates is bisected down to single days, so an outage within
    a long backlog leaves only the affected days pending.
    """
    arrival_date = col("added_on")

    def process_batch(store: Warehouse, log_events: DataFrame) -> None:
        def write_days(days: Sequence[date]) -> None:
            batch_store = store.for_batch(f"{store.batch}-{days[0]}-{days[-1]}")
            write(
                batch_store,
                log_events.filter(arrival_date.between(days[0], days[-1])).drop(
                    "added_on"
                ),
            )

        if days := sorted(log_events.agg(collect_set(arrival_date)).first()[0]):
            if failed_days := _write_days_with_bisection(write_days, days):
                store.pending(LOGS).upsert(
                    build_pending_rows(
                        log_events.filter(arrival_date.isin(failed_days)),
                        LOGS,
                        "log_consumer",
                    )
                )

    # Entries land in arrival order, so storing the date in the batch lets each attempt skip other days' Parquet pages.
    events_df = decode_events(entries, LOGS).withColumn("added_on", utc_day("added_at"))
    return runner.start(
        store, "log_consumer", process_batch, every, log_events=events_df
    )


def get_flush_reports_table(store: Warehouse) -> Table:
    """Return the table with one row per log index write made by `consume_logs_in_batches`."""
    schema = """
        first_entry_id bigint, last_entry_id bigint, events bigint, lines bigint, markers bigint,
        opened_at timestamp, flushed_at timestamp, reason string"""
    return store.table("flush_reports", schema)


def consume_logs_in_batches(
    entries: DataFrame,
    store: Warehouse,
    max_events: int = 200,
    max_seconds: float = 2,
    keep_running: bool = False,
) -> StreamingQuery:
    """Like `consume_logs`, but flush once `max_events` are buffered or `max_seconds` after the last flush.

    A flush writes everything Spark has read, which under load is far more than `max_events`. Its report
    records the wall-clock times at which the events were read and stored, and the reason ('size' or 'time').
    """
    flushed_at = datetime.now(UTC)

    def process_batch(store: Warehouse, log_events: DataFrame) -> None:
        nonlocal flushed_at
        opened_at, event_count = datetime.now(UTC), log_events.count()
        if not event_count:
            return
        if event_count < max_events:
            time.sleep(
                min(
                    max(
                        max_seconds - (datetime.now(UTC) - flushed_at).total_seconds(),
                        0,
                    ),
                    max_seconds,
                )
            )
        apply_logs(store, log_events)
        flushed_at = datetime.now(UTC)
        get_flush_reports_table(store).append(
            log_events.agg(
                F.min("entry_id").alias("first_entry_id"),
                F.max("entry_id").alias("last_entry_id"),
                count("*").alias("events"),
                count_if(~col("eos")).alias("lines"),
                count_if("eos").alias("markers"),
                lit(opened_at).alias("opened_at"),
                lit(flushed_at).alias("flushed_at"),
                lit("time" if event_count < max_events else "size").alias("reason"),
            )
        )

    every = "0 seconds" if keep_running else None
    return runner.start(
        store,
        "batching_log_consumer",
        process_batch,
        every,
        log_events=decode_events(entries, LOGS),
    )


def orchestrate(
    telemetry: Telemetry, entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a run for each new submission, and advance runs as their steps finish or are rejected."""
    return runner.start(
        store,
        "orchestrator",
        workflows.advance,
        every,
        endings=filter_terminal_reports(decode_events(entries, STATUS)).select(
            *STEP_KEY, "entry_id", "status", "added_at"
        ),
        answers=telemetry.stream("schedule_responses"),
        requests=telemetry.stream("workflow_requests"),
    )
