"""Ingestion and batch queries for raw Docker events, Kubernetes events and container logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    map_entries,
    sort_array,
    transform,
)

from jobtrail.analytics import inventory, steps
from jobtrail.functions.times import format_iso_timestamp
from jobtrail.operators import docker, kubernetes, log_text
from jobtrail.plans.moments import NOW
from jobtrail.skew.keyed import STEP_KEY, union_all
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import ingest
from jobtrail.streaming.runner import await_queries


def _docker_status_view(events: DataFrame) -> DataFrame:
    detail_columns = ["status", "image", "cmd", "message", "exit_code"]
    return events.select(
        "seq",
        "container_id",
        *STEP_KEY,
        *detail_columns,
        format_iso_timestamp("event_time").alias("iso_time"),
        "event_id"
    )


def _watched(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    data = Telemetry(spark, folder)
    return kubernetes.filter_worker_rows(data.table(feed), data.namespace)


def job_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job and step of each Docker worker, flagging mismatches between its label and name."""
    return docker.get_container_metadata(
        Telemetry(spark, folder).table("container_inspects")
    ).drop("image", "cmd")


def docker_change_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Convert Docker lifecycle actions to status events, with the image and command from the first snapshot."""
    data = Telemetry(spark, folder)
    return _docker_status_view(
        docker.change_statuses(
            data.table("container_events"), data.table("container_inspects")
        )
    )


def container_snapshot_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Convert Docker container snapshots to status events."""
    return _docker_status_view(
        docker.snapshot_statuses(Telemetry(spark, folder).table("container_inspects"))
    )


def container_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find periodic snapshots that indicate events missing from the change feed."""
    data = Telemetry(spark, folder)
    return docker.detect_status_drift(
        data.table("container_events"), data.table("container_inspects")
    )


def vanished_containers(spark: SparkSession, folder: str) -> DataFrame:
    """Find containers that were removed before a terminal event was reported."""
    return docker.find_unexpected_destroys(
        Telemetry(spark, folder).table("container_events")
    )


def k8s_job_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each Kubernetes Job observation to a status event."""
    events = kubernetes.job_statuses(
        _watched(spark, folder, "k8s_job_events")
    ).withColumnRenamed("job_name", "name")
    return events.select(
        "seq", "name", *STEP_KEY, "status", "image", "cmd", "event_time", "event_id"
    )


def k8s_exit_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pod exit code as of each Kubernetes Job observation."""
    observations = kubernetes.job_statuses(_watched(spark, folder, "k8s_job_events"))
    enriched = kubernetes.with_exit_codes(
        observations, kubernetes.pod_versions(_watched(spark, folder, "k8s_pod_events"))
    )
    return enriched.withColumnRenamed("job_name", "name").select(
        "seq", "name", "pod_name", "exit_code"
    )


def pod_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find pod events with an image or configuration error that permanently blocks their Job."""
    failures = kubernetes.pod_failures(_watched(spark, folder, "k8s_pod_events"))
    return failures.select(
        "seq", "job_name", *STEP_KEY, "reason", "message", "image", "exit_code"
    )


def pod_log_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point at which logs first become readable, once per pod lifecycle."""
    return kubernetes.log_triggers(_watched(spark, folder, "k8s_pod_events"))


def node_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of blocked or crashed pods per node."""
    return steps.node_failure_rates(_watched(spark, folder, "k8s_pod_events"))


def log_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split container log chunks into lines and parse each line's timestamp and message."""
    lines = log_text.text_lines(Telemetry(spark, folder).table("log_chunks"))
    return lines.select("seq", "line_no", "tail_id", "stamped", "event_time", "line")


def log_line_reassembly(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete lines for each log connection, reassembling those split across chunks."""
    return log_text.reassemble_lines(Telemetry(spark, folder).table("log_chunks"))


def container_inventory(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """List existing containers and Kubernetes Jobs, flagging those long overdue for cleanup."""
    changes = docker.lifecycle_changes(
        Telemetry(spark, folder).table("container_events")
    )
    observations = kubernetes.job_observations(
        _watched(spark, folder, "k8s_job_events")
    )
    existing = union_all(
        [
            inventory.get_existing_containers(changes),
            inventory.get_existing_jobs(observations),
        ]
    )
    return inventory.flag_leaked_containers(existing, now)


def _label_texts(labels: str, name: str = "labels") -> Column:
    formatted_labels = transform(
        map_entries(labels),
        lambda label: concat(label["key"], lit("="), label["value"]),
    )
    return coalesce(sort_array(array_compact(formatted_labels)), array()).alias(name)


def _record_outcomes(
    store: Warehouse, raw_table: str, **dfs_by_outcome: DataFrame
) -> DataFrame:
    unused = (
        ingest.get_unused_records_table(store, raw_table)
        .read()
        .select("seq", "outcome")
    )
    return union_all(
        [
            unused,
            *(
                df.withColumn("outcome", lit(outcome))
                for outcome, df in dfs_by_outcome.items()
            ),
        ]
    )


def docker_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest Docker JSON records and return each record's outcome: event row, inspect row or rejected."""
    store = Warehouse.temporary(spark)
    await_queries(ingest.ingest_docker(Telemetry(spark, folder), store))
    events, inspects = map(
        ingest.get_ingested_feeds(store).table,
        ("container_events", "container_inspects"),
    )
    return _record_outcomes(
        store,
        "docker_records",
        event=events.select(
            "seq",
            "container_id",
            _label_texts("attributes"),
            "object_type",
            "action",
            "time_nano",
        ),
        inspect=inspects.select(
            "seq",
            "container_id",
            _label_texts("config.labels"),
            "name",
            "config.image",
            "config.cmd",
            "state.*",
        ),
    )


def k8s_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest Kubernetes JSON records and return each record's outcome: Job row, pod row, skipped or rejected."""
    store = Warehouse.temporary(spark)
    await_queries(ingest.ingest_kubernetes(Telemetry(spark, folder), store))
    jobs, pods = map(
        ingest.get_ingested_feeds(store).table, ("k8s_job_events", "k8s_pod_events")
    )
    common_columns = ["seq", "watch_type", "namespace", "name", _label_texts("labels")]
    template_columns = [
        _label_texts("template.labels", "template_labels"),
        "template.containers",
    ]
    return _record_outcomes(
        store,
        "k8s_records",
        job=jobs.select(*common_columns, "created_at", *template_columns, "status.*"),
        pod=pods.select(
            *common_columns,
            "uid",
            "owners",
            "node",
            "container_statuses",
            "init_container_statuses"
        ),
    )
