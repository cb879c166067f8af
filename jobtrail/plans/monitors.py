"""Queries that run each streaming monitor over all available data and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobtrail.model import LOGS, STATUS
from jobtrail.plans.moments import NOW
from jobtrail.skew.keyed import STEP_KEY
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import monitors
from jobtrail.streaming.runner import await_queries


def status_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate status events, keeping the first occurrence of each."""
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.deduplicate_statuses(
            Telemetry(spark, folder).entry_stream(STATUS), store
        )
    )
    deduplicated = monitors.get_distinct_statuses_table(store).read()
    return deduplicated.select(
        "event_id", "entry_id", *STEP_KEY, "status", "message", "event_time"
    )


def eos_progress_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each container's log volume and whether its log has ended."""
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.track_log_progress(Telemetry(spark, folder).entry_stream(LOGS), store)
    )
    return monitors.get_log_progress_table(store).read()


def status_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct status reports per hour, runtime, step type and status."""
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.count_statuses(Telemetry(spark, folder).entry_stream(STATUS), store)
    )
    return monitors.get_status_counts_table(store).read()


def log_error_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten-minute windows in which a job logged at least three errors."""
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.alert_on_error_bursts(
            Telemetry(spark, folder).entry_stream(LOGS), store
        )
    )
    return monitors.get_error_bursts_table(store).read()


def log_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each step's log, starting a new session after a gap of more than one minute."""
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.track_log_sessions(Telemetry(spark, folder).entry_stream(LOGS), store)
    )
    return monitors.get_log_sessions_table(store).read()


def terminal_eos_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each terminal status report, joined to its step's end-of-log marker if within one minute of it."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.track_drain_times(
            data.entry_stream(STATUS), data.entry_stream(LOGS), store
        )
    )
    return monitors.get_drain_times_table(store).read()


def silent_step_alerts_stream(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return intervals longer than five minutes in which a running step produced no logs."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    await_queries(
        monitors.alert_on_silence(
            data.entry_stream(STATUS), data.entry_stream(LOGS), store, now
        )
    )
    return monitors.get_silence_alerts_table(store).read()
