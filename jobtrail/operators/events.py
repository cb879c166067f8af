"""Common views of decoded events: deduplicated events, status reports, log lines, latest statuses and step spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from jobtrail.functions.ids import status_event_id
from jobtrail.functions.statuses import confirmed_status, is_confirmation, is_terminal
from jobtrail.functions.times import micros_between
from jobtrail.model import NOT_STARTED, STARTED
from jobtrail.skew.keyed import STEP_KEY, first_per_key, last_per_key

# Message set on every confirmation. Downstream systems match on this exact text.
CONFIRMATION_MESSAGE = "confirmed by celery worker"

STATUS_DETAILS = [
    "status",
    "image",
    "cmd",
    "message",
    "exit_code",
    "source",
    "event_id",
]


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the first arrival of each event id, selecting `event_id`, `entry_id` and the given columns."""
    return first_per_key(
        events.select("event_id", "entry_id", *columns), ["event_id"], "entry_id"
    )


def filter_reports(status_events: DataFrame) -> DataFrame:
    """Return status events, excluding confirmations."""
    return status_events.filter(~is_confirmation(col("status")))


def filter_terminal_reports(status_events: DataFrame) -> DataFrame:
    """Return events with a terminal status."""
    return status_events.filter(is_terminal(col("status")))


def lines(log_events: DataFrame) -> DataFrame:
    """Return log events, excluding end-of-log markers."""
    return log_events.filter(~col("eos"))


def distinct_lines(log_events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate log events, then drop end-of-log markers."""
    return lines(deduplicate_events(log_events, "eos", *columns)).drop("eos")


def recency_order() -> list[Column]:
    """Return the sort keys for selecting the latest report: newest event time, with ties going to the first arrival."""
    return [col("event_time"), bitwise_not("entry_id").alias("earliness")]


def latest_statuses(status_events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report for each step, with `entry_id`, `event_time` and the given columns."""
    return last_per_key(
        filter_reports(status_events).select(
            *STEP_KEY, "entry_id", "event_time", *columns
        ),
        STEP_KEY,
        *recency_order(),
    )


def build_status_rows(status_events: DataFrame) -> DataFrame:
    """Build a job_status row from the latest report for each step."""
    latest = latest_statuses(status_events, *STATUS_DETAILS)
    return latest.withColumnRenamed("event_time", "updated_at").drop("entry_id")


def step_spans(status_events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each step's creation, start and end times, its outcome, and any `extra_aggs`.

    Uses the earliest report of each kind, so restarts and duplicates do not affect the timestamps.
    """
    status = col("status")
    event_time = col("event_time")
    report = struct("event_time", "entry_id", "status", "exit_code")
    spans = (
        filter_reports(status_events)
        .groupBy(*STEP_KEY)
        .agg(
            F.min(when(status == NOT_STARTED, event_time)).alias("created_at"),
            F.min(when(status == STARTED, event_time)).alias("started_at"),
            F.min(when(is_terminal(status), report)).alias("ending"),
            *extra_aggs,
        )
    )
    return spans.withColumns(
        {
            "ended_at": col("ending.event_time"),
            "outcome": col("ending.status"),
            "exit_code": col("ending.exit_code"),
            "queue_us": micros_between("created_at", "started_at"),
            "run_us": micros_between("started_at", "ending.event_time"),
        }
    ).drop("ending")


def plugin_spans(status_events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `step_spans` for plugin steps, one row per job."""
    return step_spans(
        status_events.filter(col("job_type") == "plugin"), *extra_aggs
    ).drop("job_type", "created_at")


def build_confirmations(status_events: DataFrame) -> DataFrame:
    """Build a confirmation event to publish for each terminal report, using the report's `entry_id` as `seq`.

    The report's event time is preserved, so reprocessing a report produces the same event id.
    """
    confirmations = filter_terminal_reports(status_events).withColumns(
        {
            "status": confirmed_status(col("status")),
            "previous_status": col("status"),
            "message": lit(CONFIRMATION_MESSAGE),
            "seq": col("entry_id"),
            "part": lit(0),
        }
    )
    return confirmations.withColumn("event_id", status_event_id())
