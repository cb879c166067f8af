"""Queries that run the forwarders and the end-to-end pipelines built on them.

By default the feeds are treated as `complete`, so no event stays buffered waiting for late-arriving rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from jobtrail.analytics import workflows
from jobtrail.concurrency import map_concurrently
from jobtrail.functions.text import byte_count
from jobtrail.functions.times import format_iso_timestamp
from jobtrail.jobs.workflows import force_complete_runs
from jobtrail.model import COMPLETED, DOCKER, KUBERNETES, LOGS, STATUS
from jobtrail.operators import outbox
from jobtrail.operators.events import filter_reports
from jobtrail.skew.keyed import STEP_KEY, semi_join, union_all
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import control, paths, subscribers
from jobtrail.streaming.forwarders import forward_logs, forward_statuses
from jobtrail.streaming.runner import await_queries
from jobtrail.streaming.waiting import advance_deadline

_DETAIL_COLUMNS = ["image", "cmd", "message", "exit_code"]


def _create_store(spark: SparkSession, complete: bool) -> Warehouse:
    store = Warehouse.temporary(spark)
    if complete:
        advance_deadline(store)
    return store


def _forwarded_statuses(
    spark: SparkSession, folder: str, environment: str, complete: bool
) -> DataFrame:
    store = _create_store(spark, complete)
    await_queries(forward_statuses(Telemetry(spark, folder), store, environment))
    iso_time = format_iso_timestamp("event_time").alias("iso_time")
    events = store.stream(STATUS).events()
    return events.select(
        "event_id",
        "seq",
        "shard",
        *STEP_KEY,
        "status",
        "previous_status",
        *_DETAIL_COLUMNS,
        iso_time,
        "source",
    )


def _forwarded_logs(spark: SparkSession, folder: str, environment: str) -> DataFrame:
    store = Warehouse.temporary(spark)
    await_queries(forward_logs(Telemetry(spark, folder), store, environment))
    events = (
        store.stream(LOGS)
        .events()
        .withColumn("line_no", when(col("eos"), 0).otherwise(col("part")))
    )
    return events.select(
        "seq",
        "line_no",
        "event_id",
        "shard",
        *STEP_KEY,
        "container_name",
        "line",
        "stream",
        "eos",
        "event_time",
    )


def docker_event_forwarder(
    spark: SparkSession, folder: str, complete: bool = True
) -> DataFrame:
    """Return the status stream derived from the Docker change feed and snapshots."""
    return _forwarded_statuses(spark, folder, DOCKER, complete).drop("previous_status")


def k8s_event_forwarder(
    spark: SparkSession, folder: str, complete: bool = True
) -> DataFrame:
    """Return the status stream derived from the Kubernetes Job and pod feeds."""
    return _forwarded_statuses(spark, folder, KUBERNETES, complete)


def docker_log_forwarder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log stream derived from Docker container output."""
    return _forwarded_logs(spark, folder, DOCKER)


def k8s_log_forwarder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log stream derived from pod output, reading each pod's log once."""
    return _forwarded_logs(spark, folder, KUBERNETES)


def runtime_to_status_table(
    spark: SparkSession, folder: str, complete: bool = True
) -> DataFrame:
    """Run each runtime's status pipeline and return the job_status rows with event counts per step."""
    root_store = Warehouse.temporary(spark)

    def build_status_table(environment: str) -> DataFrame:
        store = Warehouse(spark, root_store.path(environment))
        if complete:
            advance_deadline(store)
        paths.run_status_path(Telemetry(spark, folder), store, environment)
        event_counts = (
            filter_reports(store.stream(STATUS).events())
            .groupBy(*STEP_KEY)
            .agg(count("*").alias("events"))
        )
        return store.job_status.read().join(event_counts, STEP_KEY)

    return union_all(
        map_concurrently(spark, build_status_table, (DOCKER, KUBERNETES))
    ).select(
        "source",
        *STEP_KEY,
        "status",
        *_DETAIL_COLUMNS,
        "event_id",
        format_iso_timestamp("updated_at").alias("updated_iso"),
        "events",
    )


def runtime_to_log_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the log pipeline and return log index statistics and flush status per step."""
    store = Warehouse.temporary(spark)
    paths.run_log_path(Telemetry(spark, folder), store, DOCKER, KUBERNETES)
    index_stats = (
        store.log_index.read()
        .groupBy(*STEP_KEY)
        .agg(
            count("*").alias("lines"),
            count_distinct("event_id").alias("distinct_lines"),
            F.sum(byte_count("line")).alias("bytes"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )
    flushed_steps = store.flush_markers.read().select(
        *STEP_KEY, lit(True).alias("flushed")
    )
    return index_stats.join(flushed_steps, STEP_KEY, "full").fillna(0).fillna(False)


def runtime_to_workflow_outcome(
    spark: SparkSession, folder: str, complete: bool = True
) -> DataFrame:
    """Return the recorded step path and status of each run reported by a runtime, without waiting for its logs."""
    store = _create_store(spark, complete)
    paths.run_workflow_path(Telemetry(spark, folder), store, DOCKER, KUBERNETES)
    if complete:
        force_complete_runs(store)
    runs = semi_join(store.job_workflow.read(), store.job_status.read(), ["job_id"])
    step_paths = workflows.get_recorded_paths(
        store.workflow_history.read().filter(col("current_step") != COMPLETED)
    )
    return runs.join(step_paths, "job_id").select(
        "job_id", "path", "current_step", "status"
    )


def _replay_feeds(data: Telemetry, complete: bool) -> Warehouse:
    """Replay recorded feeds through all services and return the warehouse. Cleanup uses the recorded timestamps."""
    store = _create_store(data.spark, complete)
    paths.run_all_paths(data, store, DOCKER, KUBERNETES)
    if complete:
        paths.replay_cleanup_checks(store)
    return store


def live_control_loop(
    spark: SparkSession, folder: str, control_plane: control.ControlPlane | None = None
) -> DataFrame:
    """Run all services and return each run's state, request counts and indexed line count.

    Without a `control_plane` this is a replay: the telemetry already contains the responses and containers, so
    requests stay in the outbox. With one, requests are dispatched to it and cleanup uses wall-clock time.
    """
    data = Telemetry(spark, folder)
    if control_plane:
        store = Warehouse.temporary(spark)
        control.ControlLoop(
            data, store, control_plane, (DOCKER, KUBERNETES)
        ).run_until_idle()
    else:
        store = _replay_feeds(data, complete=True)
    count_exprs = (
        count_if(col("action") == action).alias(f"{action}_requests")
        for action in (outbox.START, outbox.REMOVE)
    )
    request_counts = store.outbox.read().groupBy("job_id").agg(*count_exprs)
    line_counts = (
        store.log_index.read().groupBy("job_id").agg(count("*").alias("lines"))
    )
    runs = store.job_workflow.read().select(
        "job_id", "current_step", "status", "updated_at"
    )
    return (
        runs.join(request_counts, "job_id", "left")
        .join(line_counts, "job_id", "left")
        .fillna(0)
    )


def runtime_to_subscribers(
    spark: SparkSession, folder: str, complete: bool = True
) -> DataFrame:
    """Replay raw runtime feeds through the stored streams and return the events delivered to each job submitter."""
    data = Telemetry(spark, folder)
    store = _replay_feeds(data, complete)
    await_queries(
        subscribers.serve(
            subscribers.build_submitter_subscriptions(data.stream("workflow_requests")),
            store,
        )
    )
    delivered = (
        subscribers.get_served_events_table(store)
        .read()
        .withColumnsRenamed({"call_id": "request_id", "shown": "detail"})
    )
    iso_time = format_iso_timestamp("event_time").alias("iso_time")
    return delivered.select(
        "request_id",
        "pos",
        "job_id",
        "phase",
        "event_type",
        "event_id",
        iso_time,
        "detail",
    )
