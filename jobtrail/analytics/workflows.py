"""Job-level workflow analytics: progress, outcomes, paths, latency and stuck job detection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from jobtrail.functions.statuses import is_failure, is_terminal
from jobtrail.functions.steps import implied_status, status_columns
from jobtrail.functions.text import severity
from jobtrail.functions.times import SECOND, micros_between, utc_day
from jobtrail.model import CLEANUP, COMPLETED, ERRORED, FAILED, RUNNING, WORKFLOW_STEPS
from jobtrail.operators.events import (
    distinct_lines,
    deduplicate_events,
    latest_statuses,
    lines,
)
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, grand_total, last_per_key, union_all
from jobtrail.skew.ordered import KeyOrder, exact_percentiles, running_last

_JOB_KEY = ["job_id"]
_TIME_ORDER = ["event_time", "entry_id"]


def _history(workflow_events: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_events(
        workflow_events, "job_id", "current_step", "workflow_status", *columns
    ).drop("event_id")


def get_current_states(workflow_events: DataFrame) -> DataFrame:
    """Return each job's `current_step` and `workflow_status` from its last deduplicated event in arrival order."""
    return last_per_key(_history(workflow_events), _JOB_KEY, "entry_id").drop(
        "entry_id"
    )


def build_step_tracker(workflow_events: DataFrame) -> DataFrame:
    """Return six rows per job, one per workflow step, with a `state` of done, active, error or pending."""
    pos = col("index") + 1
    current_pos = array_position(lit(list(WORKFLOW_STEPS)), col("current_step"))
    state = (
        when(pos < current_pos, "done")
        .when(pos > current_pos, "pending")
        .when(col("workflow_status").isin(ERRORED, FAILED), "error")
        .when(col("step") == COMPLETED, "done")
        .otherwise("active")
    )
    return (
        get_current_states(workflow_events)
        .select("*", posexplode(lit(list(WORKFLOW_STEPS))).alias("index", "step"))
        .select("job_id", pos.alias("pos"), "step", state.alias("state"))
    )


def with_outcomes(runs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add a status column for each of a run's four steps, and the `outcome` derived from them."""
    pivoted_statuses = statuses.groupBy("job_id").agg(*status_columns())
    return runs.join(pivoted_statuses, "job_id", "left").withColumn(
        "outcome", implied_status()
    )


def get_recorded_paths(history: DataFrame) -> DataFrame:
    """Return each job's `path`: the workflow steps in its stored history, ordered by first occurrence."""
    return (
        history.filter(col("current_step").isin(*WORKFLOW_STEPS))
        .groupBy("job_id", "current_step")
        .agg(struct(F.min("pos"), "current_step").alias("entry"))
        .groupBy("job_id")
        .agg(
            array_join(sort_array(collect_list("entry"))["current_step"], ">").alias(
                "path"
            )
        )
    )


def count_workflow_paths(workflow_events: DataFrame) -> DataFrame:
    """Count jobs by workflow path and outcome, collapsing consecutive repeats of a step.

    For jobs with many events, a path segment is built per slice and only those strings are concatenated.
    """
    order = KeyOrder(
        materialize(_history(workflow_events, "event_time", "error")),
        _JOB_KEY,
        _TIME_ORDER,
    )
    step = col("current_step")
    sort_key = struct(*_TIME_ORDER).alias("moment")
    transitions = sort_array(
        collect_list(when(~step.eqNullSafe(col("step_before")), struct(sort_key, step)))
    )
    path_segments = (
        order.scan(order.rows, step_before=running_last(step).before)
        .groupBy(*order.group)
        .agg(
            F.max(struct(sort_key, "workflow_status")).alias("last"),
            when(
                size(transitions) > 0, array_join(transitions["current_step"], ">")
            ).alias("piece"),
            bool_or(col("error") != "").alias("had_error"),
        )
    )
    path_counts = materialize(
        path_segments.groupBy("job_id")
        .agg(
            array_join(
                sort_array(collect_list(struct("last", "piece")))["piece"], ">"
            ).alias("path"),
            F.max("last")["workflow_status"].alias("outcome"),
            bool_or("had_error").alias("had_error"),
        )
        .groupBy("path", "outcome")
        .agg(count("*").alias("jobs"), count_if("had_error").alias("jobs_with_error"))
    )
    return path_counts.withColumn(
        "share", col("jobs") / grand_total(path_counts, "jobs")
    )


def compute_daily_latency(workflow_events: DataFrame) -> DataFrame:
    """Compute completed job counts and latency from first event to completion, per day and final status."""
    completion = when(
        col("current_step") == COMPLETED, struct(*_TIME_ORDER, "workflow_status")
    )
    latencies = materialize(
        _history(workflow_events, "event_time")
        .groupBy("job_id")
        .agg(
            F.min("event_time").alias("began_at"), F.min(completion).alias("completion")
        )
        .filter(col("completion").isNotNull())
        .select(
            utc_day("completion.event_time").alias("day"),
            "completion.workflow_status",
            micros_between("began_at", "completion.event_time").alias("latency_us"),
        )
    )
    group_keys = ["day", "workflow_status"]
    return (
        latencies.groupBy(*group_keys)
        .agg(count("*").alias("jobs"), F.max("latency_us").alias("max_us"))
        .join(
            exact_percentiles(
                latencies, group_keys, "latency_us", p50_us=50, p95_us=95
            ),
            group_keys,
        )
        .select(*group_keys, "jobs", "p50_us", "p95_us", "max_us")
    )


def find_stuck_jobs(
    workflow_events: DataFrame,
    status_events: DataFrame,
    log_events: DataFrame,
    now: datetime,
    idle_seconds: int = 3600,
) -> DataFrame:
    """Find running jobs with no workflow event for more than `idle_seconds` and diagnose the cause."""
    idle_jobs = (
        last_per_key(_history(workflow_events, "event_time"), _JOB_KEY, *_TIME_ORDER)
        .withColumns(
            {
                "idle_us": micros_between("event_time", lit(now)),
                "job_type": col("current_step"),
            }
        )
        .filter(
            (col("workflow_status") == RUNNING)
            & (col("idle_us") > idle_seconds * SECOND)
        )
    )
    statuses = latest_statuses(status_events, "status").select(
        *STEP_KEY, col("status").alias("step_status")
    )
    last_line_times = (
        lines(log_events)
        .groupBy(*STEP_KEY)
        .agg(F.max("event_time").alias("last_line_at"))
    )
    diagnosis = (
        when(col("current_step") == CLEANUP, "cleanup_pending")
        .when(col("step_status").isNull(), "no_container")
        .when(is_terminal(col("step_status")), "missed_end")
        .otherwise("no_end_reported")
    )
    return (
        idle_jobs.join(statuses, STEP_KEY, "left")
        .join(last_line_times, STEP_KEY, "left")
        .select(
            "job_id",
            "current_step",
            "idle_us",
            "step_status",
            "last_line_at",
            diagnosis.alias("diagnosis"),
        )
    )


def summarize_jobs(
    runs: DataFrame,
    status_events: DataFrame,
    log_events: DataFrame,
    workflow_events: DataFrame,
) -> DataFrame:
    """Return one summary row for each job that has a run or any event."""
    error = when(severity(col("line")) == "error", struct(*_TIME_ORDER, "line")).alias(
        "error"
    )
    log_events = materialize(
        log_events.select("event_id", "entry_id", "job_id", "eos", error)
    )
    status_events = materialize(
        status_events.select(*STEP_KEY, "entry_id", "event_time", "status")
    )
    status = col("status")
    step_stats = (
        latest_statuses(status_events, "status")
        .groupBy("job_id")
        .agg(
            count("*").cast("int").alias("steps"),
            count_if(is_failure(status)).cast("int").alias("failed_steps"),
            F.max(when(col("job_type") == "plugin", status)).alias("plugin_status"),
        )
    )
    log_stats = (
        distinct_lines(log_events, "job_id", "error")
        .groupBy("job_id")
        .agg(
            count("*").alias("lines"),
            count("error").alias("error_lines"),
            F.min("error")["line"].alias("first_error"),
        )
    )
    job_ids = union_all(
        df.select("job_id") for df in (runs, status_events, log_events, workflow_events)
    )
    summary = job_ids.filter(col("job_id") != "").distinct()
    for job_details in (
        runs.select("job_id", "auid", "image"),
        step_stats,
        get_current_states(workflow_events),
        log_stats,
    ):
        summary = summary.join(job_details, "job_id", "left")
    return summary.fillna(0, ["steps", "failed_steps", "lines", "error_lines"])
