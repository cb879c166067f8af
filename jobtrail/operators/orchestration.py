"""The workflow state machine, applied to all runs at once.

A run never revisits a step, so there is no need to iterate over a job's reports. One running
minimum per step finds the report that ends it, without collecting a job's reports in one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from jobtrail.functions.ids import workflow_event_id
from jobtrail.functions.statuses import is_terminal
from jobtrail.functions.steps import next_step
from jobtrail.functions.text import non_empty
from jobtrail.model import CLEANUP, ERRORED, JOB_TYPES, RUNNING, STARTED
from jobtrail.operators.events import filter_terminal_reports
from jobtrail.operators.requests import SITE_SETTINGS
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import zero_if_null, skew_join
from jobtrail.skew.ordered import KeyOrder, running_min


def ends_immediately() -> Column:
    """Return whether a schedule response ends its step without running a container."""
    return col("error").isNotNull() | is_terminal(col("compute_status"))


def _first_responses(responses: DataFrame) -> DataFrame:
    """Return each job's first control plane response per step. `outcome` is set if it ends the step."""
    is_rejected = col("error").isNotNull()
    status = col("compute_status")
    response = struct(
        when(is_rejected, ERRORED).when(is_terminal(status), status).alias("outcome"),
        is_rejected.alias("refused"),
        non_empty("error").alias("error"),
    )
    step_aggs = (
        min_by("answer", when(col("step") == step, col("attempt"))).alias(step)
        for step in JOB_TYPES
    )
    return (
        responses.withColumn("answer", response)
        .groupBy("job_id")
        .agg(struct(*step_aggs).alias("answers"))
    )


def _next_step(step: str) -> Column:
    """Return a run's current step (`at`) after applying the response and terminal report for `step`."""
    outcome = coalesce(f"answers.{step}.outcome", f"{step}_end.status")
    return when(
        (col("at") == step) & outcome.isNotNull(), next_step(step, outcome)
    ).otherwise(col("at"))


def _step_ending_reports(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return, per job, the report that ends each step (if any) and the terminal report count."""
    run_state = runs.select(
        "job_id",
        "created_at",
        col("current_step").alias("at"),
        "answers",
        *SITE_SETTINGS,
    )
    reports = filter_terminal_reports(status_events).select(
        "job_id", "job_type", "entry_id", "status", "added_at"
    )
    order = KeyOrder(
        materialize(skew_join(reports, run_state, ["job_id"])), ["job_id"], ["entry_id"]
    )
    rows = order.rows
    for step in JOB_TYPES:
        is_waiting = (col("at") == step) & col(f"answers.{step}.outcome").isNull()
        ends_step = (
            is_waiting
            & (col("job_type") == step)
            & (col("added_at") >= col("created_at"))
        )
        ending_report = running_min(
            when(ends_step, struct("entry_id", "status", "added_at"))
        )
        rows = order.scan(rows, **{f"{step}_end": ending_report}).withColumn(
            "at", _next_step(step)
        )
    step_aggs = (F.min(f"{step}_end").alias(f"{step}_end") for step in JOB_TYPES)
    return rows.groupBy("job_id").agg(*step_aggs, count("*").alias("terminal_reports"))


def advance_workflows(
    workflows: DataFrame, responses: DataFrame, status_events: DataFrame | None = None
) -> DataFrame:
    """Advance job_workflow rows as far as their schedule responses and terminal reports allow.

    A step ends immediately if the control plane rejects it or responds with a terminal status.
    Otherwise it ends on its next terminal report. Reports are applied in `entry_id` order; those for
    another step, or from before the run was created, are permanently ignored.

    Returns the updated rows with their `visits`, starting from the original `current_step`, and the
    `used_reports` and `ignored_reports` counts.
    """
    runs = workflows.join(_first_responses(responses), "job_id", "left")
    if status_events is None:
        null_report = lit(None).cast(
            "struct<entry_id: bigint, status: string, added_at: timestamp>"
        )
        runs = runs.withColumns(
            {f"{step}_end": null_report for step in JOB_TYPES}
        ).withColumn("terminal_reports", lit(0))
    else:
        runs = materialize(runs)
        runs = runs.join(_step_ending_reports(runs, status_events), "job_id", "left")
    runs = runs.withColumn("at", col("current_step"))
    for step in JOB_TYPES:
        response = col("answers")[step]
        runs = runs.withColumns(
            {
                f"{step}_visit": _visit(
                    step,
                    response["outcome"].isNotNull(),
                    response["refused"],
                    response["error"],
                ),
                "updated_at": coalesce(f"{step}_end.added_at", "updated_at"),
                "at": _next_step(step),
            }
        )
    cleanup_visit = _visit(CLEANUP, lit(False), lit(False), lit(None).cast("string"))
    used_report_count = sum(
        col(f"{step}_end").isNotNull().cast("int") for step in JOB_TYPES
    )
    rejection_count = array_size(F.filter("visits", lambda visit: visit["refused"]))
    return (
        runs.withColumn(
            "visits",
            array_compact(
                array(*(f"{step}_visit" for step in JOB_TYPES), cleanup_visit)
            ),
        )
        .withColumns(
            {
                "current_step": col("at"),
                "first_pos": col("last_pos"),
                "last_pos": col("last_pos")
                + array_size("visits")
                - 1
                + rejection_count,
                "used_reports": used_report_count,
                "ignored_reports": zero_if_null("terminal_reports") - used_report_count,
            }
        )
        .select(
            *workflows.columns, "first_pos", "visits", "used_reports", "ignored_reports"
        )
    )


def _visit(step: str, is_instant: Column, is_rejected: Column, error: Column) -> Column:
    visit = struct(
        lit(step).alias("step"),
        col("updated_at").alias("entered_at"),
        is_instant.alias("instant"),
        is_rejected.eqNullSafe(True).alias("refused"),
        error.alias("error"),
    )
    return when(col("at") == step, visit)


def route() -> Column:
    """Return the visited steps of an `advance_workflows` row as a '>'-separated string."""
    return array_join(col("visits.step"), ">")


def entered_steps(advanced_runs: DataFrame) -> DataFrame:
    """Return one row per run and entered container step, with `entered_at` and `instant`."""
    return (
        advanced_runs.select("*", inline("visits"))
        .filter(col("step") != CLEANUP)
        .drop("visits")
    )


def build_transition_events(advanced_runs: DataFrame) -> DataFrame:
    """Build workflow events for each visit: a start event, plus an error event if the step was rejected."""

    def build_visit_events(visit: Column) -> Column:
        def build_event(status: str, error: Column) -> Column:
            return struct(
                visit["step"].alias("current_step"),
                lit(status).alias("current_step_status"),
                lit(RUNNING).alias("workflow_status"),
                error.alias("error"),
                visit["entered_at"].alias("event_time"),
            )

        rejection_event = when(visit["refused"], build_event(ERRORED, visit["error"]))
        return array_compact(
            array(build_event(STARTED, lit(None).cast("string")), rejection_event)
        )

    events = posexplode(flatten(transform("visits", build_visit_events))).alias(
        "index", "event"
    )
    return (
        advanced_runs.select(
            "job_id", col("created_at").alias("submitted_at"), "first_pos", events
        )
        .select(
            "job_id",
            "submitted_at",
            (col("first_pos") + col("index")).alias("pos"),
            "event.*",
        )
        .withColumn("event_id", workflow_event_id())
    )


def build_current_state_events(workflows: DataFrame, step_status: str) -> DataFrame:
    """Build a workflow event describing the current state of each job_workflow row."""
    return workflows.select(
        "job_id",
        col("created_at").alias("submitted_at"),
        col("last_pos").alias("pos"),
        "current_step",
        lit(step_status).alias("current_step_status"),
        col("status").alias("workflow_status"),
        lit(None).cast("string").alias("error"),
        col("updated_at").alias("event_time"),
    ).withColumn("event_id", workflow_event_id())
