"""Workflow run queries: submission, orchestration, cleanup, history and job-level reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, lit, row_number, when

from jobtrail.analytics import lineage
from jobtrail.analytics import workflows as reports
from jobtrail.functions.statuses import is_terminal
from jobtrail.functions.text import non_empty
from jobtrail.jobs import loading, workflows
from jobtrail.model import FAILED, JOB_TYPES, LOGS, STATUS, WORKFLOW
from jobtrail.operators import orchestration, outbox, requests
from jobtrail.operators.events import latest_statuses
from jobtrail.plans.moments import NOW
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import scheduling
from jobtrail.streaming.consumers import orchestrate
from jobtrail.streaming.runner import await_queries


def _load_runs(data: Telemetry, *columns: str) -> DataFrame:
    return requests.parse_accepted_requests(data.table("workflow_requests"), *columns)


def _backfill(data: Telemetry, store: Warehouse) -> DataFrame:
    submissions = data.table("workflow_requests")
    responses = data.table("schedule_responses")
    return workflows.backfill(store, submissions, responses, data.events(STATUS))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each submission, with the invalid fields of rejected requests."""
    return requests.classify_requests(
        Telemetry(spark, folder).table("workflow_requests")
    )


def workflow_submit(spark: SparkSession, folder: str) -> DataFrame:
    """Process all submissions and return the job_workflow table before any step has finished."""
    store = Warehouse.temporary(spark)
    workflows.submit(store, Telemetry(spark, folder).table("workflow_requests"))
    return store.job_workflow.read().drop("updated_at", "last_pos")


def submit_and_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Submit runs and return the start requests made before any container reports, with control plane responses."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    scheduling.submit_and_schedule(
        data,
        store,
        scheduling.make_replay_control_plane(data.table("schedule_responses")),
    )
    step_window = Window.partitionBy("job_id").orderBy(
        array_position(lit(list(JOB_TYPES)), col("step"))
    )
    status = col("compute_status")
    result = (
        when(col("error").isNotNull(), FAILED)
        .when(is_terminal(status), status)
        .otherwise("scheduled")
    )
    return (
        scheduling.get_step_responses_table(store)
        .read()
        .join(store.job_workflow.read(), "job_id")
        .withColumns(
            {
                "pos": row_number().over(step_window),
                "result": result,
                "error": non_empty("error"),
            }
        )
        .select(
            "job_id",
            "pos",
            "request_id",
            "step",
            "endpoint",
            "result",
            "error",
            "current_step",
        )
    )


def workflow_orchestrator(spark: SparkSession, folder: str) -> DataFrame:
    """Run the orchestrator on the status stream and return the recorded transition history."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    await_queries(orchestrate(data, data.entry_stream(STATUS), store))
    event_columns = [
        "current_step",
        "current_step_status",
        "workflow_status",
        "error",
        "event_id",
        "event_time",
    ]
    return store.workflow_history.read().select(
        "job_id", col("pos").cast("int"), *event_columns
    )


def workflow_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill runs in one batch and return each run's path, current step, and used and ignored reports."""
    runs = _backfill(Telemetry(spark, folder), Warehouse.temporary(spark))
    path = orchestration.route().alias("path")
    return runs.select(
        "job_id", "current_step", path, "used_reports", "ignored_reports", "updated_at"
    )


def step_request_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control plane request written to the outbox for each step that a run entered."""
    store = Warehouse.temporary(spark)
    workflows.request_steps(store, _backfill(Telemetry(spark, folder), store))
    return outbox.unpack_start_requests(store.outbox.read())


def workflow_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final status of each run in cleanup and how long it waited for its logs."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    _backfill(data, store)
    completed_runs = workflows.complete(store, data.events(STATUS), data.log_closings())
    return completed_runs.select(
        "job_id", "cleanup_at", "completed_at", "retries", "forced", "workflow_status"
    )


def workflow_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the workflow stream into a typed archive, excluding invalid entries."""
    store = Warehouse.temporary(spark)
    loading.archive_events(store, Telemetry(spark, folder).entries(WORKFLOW), WORKFLOW)
    return loading.event_archive(store, WORKFLOW).read()


def workflow_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return the workflow event history, deduplicated and numbered within each job."""
    store = Warehouse.temporary(spark)
    workflows.record_history(store, Telemetry(spark, folder).events(WORKFLOW))
    return store.workflow_history.read().drop("submitted_at")


def workflow_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each run's four steps and the final status they imply."""
    data = Telemetry(spark, folder)
    runs = _load_runs(data, *requests.SITE_SETTINGS)
    outcomes = reports.with_outcomes(
        runs, latest_statuses(data.events(STATUS), "status")
    )
    return outcomes.drop("request_id", "created_at", *requests.SITE_SETTINGS)


def step_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six-step progress tracker for each job."""
    return reports.build_step_tracker(Telemetry(spark, folder).events(WORKFLOW))


def workflow_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct workflow paths and the share of jobs that took each."""
    return reports.count_workflow_paths(Telemetry(spark, folder).events(WORKFLOW))


def workflow_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completed job counts and end-to-end latency percentiles per day and final status."""
    return reports.compute_daily_latency(Telemetry(spark, folder).events(WORKFLOW))


def stuck_workflows(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Find running jobs that have made no progress for over an hour, with the likely cause."""
    data = Telemetry(spark, folder)
    return reports.find_stuck_jobs(
        data.events(WORKFLOW), data.events(STATUS), data.events(LOGS), now
    )


def job_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per job with its owner, image, step and workflow statuses, and log errors."""
    data = Telemetry(spark, folder)
    runs = _load_runs(data, "auid", "image")
    return reports.summarize_jobs(
        runs, data.events(STATUS), data.events(LOGS), data.events(WORKFLOW)
    )


def job_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's parent (the run whose output it reads) and the root of its lineage."""
    return lineage.compute_lineage(
        _load_runs(Telemetry(spark, folder), *lineage.DIRECTORY_COLUMNS)
    )


def failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs downstream of a failed plugin."""
    data = Telemetry(spark, folder)
    return lineage.failure_impact(
        _load_runs(data, *lineage.DIRECTORY_COLUMNS), data.events(STATUS)
    )


def lineage_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """Find the path with the longest total plugin run time in each lineage tree."""
    data = Telemetry(spark, folder)
    return lineage.find_critical_paths(
        _load_runs(data, *lineage.DIRECTORY_COLUMNS), data.events(STATUS)
    )
