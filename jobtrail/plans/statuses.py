"""Status stream queries: decoding, the status table, confirmations and step analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobtrail.analytics import steps
from jobtrail.jobs import loading
from jobtrail.model import STATUS
from jobtrail.operators import events, requests
from jobtrail.plans.moments import LAST_MINUTE
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming.consumers import consume_statuses
from jobtrail.streaming.runner import await_queries

_EVENT_COLUMNS = [
    *STEP_KEY,
    "status",
    "previous_status",
    "image",
    "cmd",
    "message",
    "exit_code",
    "event_time",
    "source",
]


def status_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the status stream into a typed archive, excluding invalid entries."""
    store = Warehouse.temporary(spark)
    loading.archive_events(store, Telemetry(spark, folder).entries(STATUS), STATUS)
    return (
        loading.event_archive(store, STATUS)
        .read()
        .select("entry_id", "shard", "event_id", *_EVENT_COLUMNS)
    )


def status_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the entire status stream and return the resulting job_status table."""
    store = Warehouse.temporary(spark)
    await_queries(
        consume_statuses(Telemetry(spark, folder).entry_stream(STATUS), store)
    )
    return store.job_status.read()


def status_merge(
    spark: SparkSession, folder: str, cut: datetime = LAST_MINUTE
) -> DataFrame:
    """Build job_status as of `cut`, upsert the later reports, and return each row with its change type."""
    store = Warehouse.temporary(spark)
    status_events = Telemetry(spark, folder).events(STATUS)
    is_before_cutoff = col("added_at") < lit(cut)
    store.job_status.replace(
        events.build_status_rows(status_events.filter(is_before_cutoff))
    )
    changes = loading.merge_reports(store, status_events.filter(~is_before_cutoff))
    merged = store.job_status.read().select(
        *STEP_KEY, "status", "exit_code", "event_id", "updated_at"
    )
    old_status = when(col("change").isNull(), col("status")).otherwise(
        col("old_status")
    )
    return (
        merged.join(changes, STEP_KEY, "left")
        .withColumn("old_status", old_status)
        .fillna("untouched", ["change"])
    )


def confirmed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return a confirmation for each terminal report, keyed by the report's entry ID."""
    stream = Warehouse.temporary(spark).stream(STATUS)
    stream.publish(
        materialize(events.build_confirmations(Telemetry(spark, folder).events(STATUS)))
    )
    return stream.events().select(
        col("seq").alias("entry_id"), "event_id", "shard", *_EVENT_COLUMNS
    )


def stale_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that arrived too late to update the status table, with the reason for each."""
    return steps.find_stale_reports(Telemetry(spark, folder).events(STATUS))


def unconfirmed_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Find terminal reports that were not confirmed within ten seconds."""
    return steps.unconfirmed_terminals(Telemetry(spark, folder).events(STATUS))


def step_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the queue time and run time of each step."""
    return events.step_spans(Telemetry(spark, folder).events(STATUS))


def image_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the failure rate, out-of-memory exits and typical run time per plugin image."""
    data = Telemetry(spark, folder)
    return steps.image_reliability(
        requests.parse_accepted_requests(data.table("workflow_requests"), "image"),
        data.events(STATUS),
    )


def running_steps_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of concurrent containers per step type."""
    return steps.compute_daily_peak_concurrency(Telemetry(spark, folder).events(STATUS))


def resource_usage_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reserved core, memory and GPU hours per user and month."""
    data = Telemetry(spark, folder)
    request_columns = (
        "auid",
        "number_of_workers",
        "cpu_limit",
        "memory_limit",
        "gpu_limit",
    )
    return steps.compute_usage_by_user(
        requests.parse_accepted_requests(
            data.table("workflow_requests"), *request_columns
        ),
        data.events(STATUS),
    )


def failure_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily failures per step type, flagging days with over twice the failure rate of the prior two weeks."""
    return steps.detect_failure_spikes(Telemetry(spark, folder).events(STATUS))
