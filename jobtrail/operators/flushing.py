"""Determine when a run's logs have been flushed so that its containers can be removed.

End-of-log markers can be lost, so they are only a hint. A step also counts as flushed once it has been
terminal for the quiet period, and a run that times out waiting for logs is forced to complete.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from jobtrail.functions.statuses import is_terminal
from jobtrail.functions.steps import final_status, implied_status, status_columns
from jobtrail.functions.times import SECOND, floor_div, micros_between, add_micros
from jobtrail.model import (
    COMPLETED,
    JOB_TYPES,
    MARKER_TTL_SECONDS,
    QUIET_PERIOD_SECONDS,
)
from jobtrail.operators.events import latest_statuses, recency_order, filter_reports
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, skew_join, union_all

MARKER_TTL = MARKER_TTL_SECONDS * SECOND


@dataclass(frozen=True)
class CleanupPolicy:
    """Retry limit, retry interval and quiet period used while cleanup waits for logs to flush."""

    retries: int = 30
    retry_seconds: int = 2
    quiet_seconds: int = QUIET_PERIOD_SECONDS


def build_flush_markers(
    flushed_steps: DataFrame, time_column: Column | str = "added_at"
) -> DataFrame:
    """Build one flush marker per step, set at the step's latest `time_column` value."""
    markers = flushed_steps.groupBy(*STEP_KEY).agg(F.max(time_column).alias("set_at"))
    return markers.withColumn("expires_at", add_micros("set_at", MARKER_TTL))


def marker_states(
    log_events: DataFrame, workflow_events: DataFrame, now: datetime
) -> DataFrame:
    """Return each step's flush marker with its `state`: 'cleared' by job completion, 'expired' or 'live'."""
    has_arrived = col("added_at") <= lit(now)
    all_markers = materialize(
        build_flush_markers(log_events.filter(col("eos") & has_arrived))
    )
    completions = workflow_events.filter(
        (col("current_step") == COMPLETED) & has_arrived
    ).select("job_id", "added_at")
    cleared_markers = (
        skew_join(completions, all_markers, ["job_id"])
        .filter(
            (col("added_at") >= col("set_at")) & (col("added_at") < col("expires_at"))
        )
        .select(*STEP_KEY, lit("cleared").alias("state"))
        .distinct()
    )
    expiry_state = when(col("expires_at") <= lit(now), "expired").otherwise("live")
    return all_markers.join(cleared_markers, STEP_KEY, "left").withColumn(
        "state", coalesce("state", expiry_state)
    )


def _is_waiting(
    status: Column, age_us: Column, has_marker: Column, quiet_seconds: int
) -> Column:
    return ~has_marker & ~(is_terminal(status) & (age_us >= quiet_seconds * SECOND))


def check_cleanup_readiness(
    statuses: DataFrame,
    flush_markers: DataFrame,
    now: datetime,
    quiet_seconds: int = QUIET_PERIOD_SECONDS,
) -> DataFrame:
    """Flag whether each job_status row still blocks cleanup and whether its job is ready."""
    live_markers = flush_markers.filter(col("expires_at") > lit(now))
    steps = statuses.join(live_markers, STEP_KEY, "left").select(
        *STEP_KEY,
        "status",
        micros_between("updated_at", lit(now)).alias("age_us"),
        col("expires_at").isNotNull().alias("marked"),
    )
    is_waiting = _is_waiting(col("status"), col("age_us"), col("marked"), quiet_seconds)
    job_window = Window.partitionBy("job_id")
    return steps.withColumn("waiting", is_waiting).withColumn(
        "job_ready", ~bool_or("waiting").over(job_window)
    )


def check_cleanup_readiness_from_events(
    status_events: DataFrame, log_events: DataFrame, now: datetime
) -> DataFrame:
    """Run `check_cleanup_readiness` on the state derived from events that had arrived by `now`."""
    has_arrived = col("added_at") <= lit(now)
    statuses = latest_statuses(
        status_events.filter(has_arrived), "status"
    ).withColumnRenamed("event_time", "updated_at")
    return check_cleanup_readiness(
        statuses, build_flush_markers(log_events.filter(col("eos") & has_arrived)), now
    )


def find_ready_runs(
    workflows: DataFrame,
    statuses: DataFrame,
    flush_markers: DataFrame,
    now: datetime,
    policy: CleanupPolicy,
) -> DataFrame:
    """Return job_workflow rows in cleanup that can complete at `now`, adding `completed_at` and `workflow_status`."""
    job_readiness = (
        check_cleanup_readiness(statuses, flush_markers, now, policy.quiet_seconds)
        .groupBy("job_id")
        .agg(bool_or("waiting").alias("waiting"), *status_columns())
    )
    timed_out = (
        micros_between("updated_at", lit(now))
        >= policy.retries * policy.retry_seconds * SECOND
    )
    return (
        workflows.join(job_readiness, "job_id", "left")
        .filter(~col("waiting").eqNullSafe(True) | timed_out)
        .withColumns({"completed_at": lit(now), "workflow_status": implied_status()})
    )


def _updates_per_check(
    runs: DataFrame,
    status_events: DataFrame,
    log_events: DataFrame,
    policy: CleanupPolicy,
) -> DataFrame:
    """Collect, per job, the latest report and marker that become visible for each step at each readiness check.

    The array has at most one element per step and check, regardless of how many events a job has.
    """
    events = union_all(
        [
            filter_reports(status_events).select(
                *STEP_KEY,
                "added_at",
                struct(*recency_order(), "status").alias("report"),
            ),
            log_events.filter("eos").select(
                *STEP_KEY, "added_at", col("added_at").alias("marked_at")
            ),
        ]
    )
    lead_us = micros_between("added_at", "cleanup_at")
    first_check = greatest(-floor_div(lead_us, policy.retry_seconds * SECOND), lit(0))
    return (
        skew_join(events, runs.select("job_id", "cleanup_at"), ["job_id"])
        .withColumn("check", first_check)
        .filter(col("check") <= policy.retries)
        .groupBy(*STEP_KEY, "check")
        .agg(F.max("report").alias("report"), F.max("marked_at").alias("marked_at"))
        .groupBy("job_id")
        .agg(
            collect_list(struct("job_type", "check", "report", "marked_at")).alias(
                "news"
            )
        )
    )


def compute_completions(
    workflows: DataFrame,
    status_events: DataFrame,
    log_events: DataFrame,
    policy: CleanupPolicy = CleanupPolicy(),
) -> DataFrame:
    """Compute the completion time and outcome of job_workflow rows in cleanup from the events visible at each check.

    Adds `cleanup_at`, `completed_at`, `retries`, `forced` and `workflow_status`.
    """

    def get_check_time(check: Column) -> Column:
        return add_micros(
            "cleanup_at", check.cast("long") * (policy.retry_seconds * SECOND)
        )

    def get_latest(step: Column | str, check: Column, field: str) -> Column:
        return array_max(
            F.filter("news", lambda x: (x["job_type"] == step) & (x["check"] <= check))[
                field
            ]
        )

    def blocks_cleanup(step: Column, check: Column) -> Column:
        report = get_latest(step, check, "report")
        has_marker = (
            micros_between(get_latest(step, check, "marked_at"), get_check_time(check))
            < MARKER_TTL
        ).eqNullSafe(True)
        age_us = micros_between(report["event_time"], get_check_time(check))
        return report.isNotNull() & _is_waiting(
            report["status"], age_us, has_marker, policy.quiet_seconds
        )

    def keep_first_ready_check(acc: Column, check: Column) -> Column:
        is_ready = ~exists(
            lit(list(JOB_TYPES)), lambda step: blocks_cleanup(step, check)
        )
        return coalesce(acc, when(is_ready, check))

    runs = workflows.withColumn("cleanup_at", col("updated_at"))
    checks = sequence(lit(0), lit(policy.retries))
    retries = col("retries")
    return (
        runs.join(
            _updates_per_check(runs, status_events, log_events, policy),
            "job_id",
            "left",
        )
        .withColumn(
            "retries", aggregate(checks, lit(None).cast("int"), keep_first_ready_check)
        )
        .withColumns(
            {
                "forced": retries.isNull(),
                "retries": coalesce(retries, lit(policy.retries)),
            }
        )
        .withColumns(
            {
                "completed_at": get_check_time(retries),
                "workflow_status": final_status(
                    {
                        step: get_latest(step, retries, "report")["status"]
                        for step in JOB_TYPES
                    }
                ),
            }
        )
        .drop("news")
    )
