"""Single-job lookups and stream health queries over the warehouse tables.

The job id filter is pushed down to the Parquet scans. For batched or point-in-time
queries, see `operators.serving` and `operators.subscriptions`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros

from jobtrail.model import (
    ACKED_EVENT_TYPES,
    EVENT_TYPES,
    LOGS,
    NOT_FOUND,
    STATUS,
    WORKFLOW,
)
from jobtrail.operators import shards
from jobtrail.operators.serving import DEFAULT_PAGE_LINES
from jobtrail.operators.subscriptions import REPLAY_LINES, REPLAY_ORDER, json_frame
from jobtrail.skew.keyed import union_all
from jobtrail.skew.ordered import numbered
from jobtrail.sources.tables import Table
from jobtrail.sources.warehouse import Warehouse

_LOG_ORDER = ("event_time", "entry_id")


def _lookup_job(table: Table, job_id: str) -> DataFrame:
    return table.lookup(
        table.spark.range(1, numPartitions=1).select(lit(job_id).alias("job_id")),
        ["job_id"],
    )


def step_statuses(store: Warehouse, job_id: str) -> DataFrame:
    """Return the latest status of each of the job's steps, oldest first."""
    return _lookup_job(store.job_status, job_id).orderBy("updated_at", "job_type")


def workflow_state(store: Warehouse, job_id: str) -> DataFrame:
    """Return one row with the job's current step and status. The status is 'not_found' if the job has no run."""
    state = struct("current_step", "status", "created_at", "updated_at")
    job_state = _lookup_job(store.job_workflow, job_id).agg(F.max(state).alias("state"))
    return job_state.select(lit(job_id).alias("job_id"), "state.*").fillna(
        NOT_FOUND, ["status"]
    )


def workflow_history(store: Warehouse, job_id: str) -> DataFrame:
    """Return the job's workflow events in the order they were recorded."""
    return _lookup_job(store.workflow_history, job_id).orderBy("pos")


def get_log_page(
    store: Warehouse, job_id: str, limit: int = DEFAULT_PAGE_LINES, offset: int = 0
) -> DataFrame:
    """Return a page of log lines, oldest first, with the job's `total` line count. `offset` counts from the newest."""
    lines = store.log_index.of_job(job_id)
    ranked = numbered(
        lines.select("job_id", *_LOG_ORDER), ["job_id"], _LOG_ORDER, descending=True
    )
    page = lines.join(
        ranked.filter((col("pos") - max(offset, 0)).between(1, limit)),
        "entry_id",
        "left_semi",
    )
    return page.withColumn("total", lines.select(count("*")).scalar()).orderBy(
        *_LOG_ORDER
    )


def replay(
    store: Warehouse, job_id: str, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Replay the job's stored events as tagged JSON frames: statuses, workflow events, then the latest log lines."""
    events_by_type = {
        STATUS: step_statuses(store, job_id).withColumnRenamed(
            "updated_at", "event_time"
        ),
        WORKFLOW: workflow_history(store, job_id),
        LOGS: get_log_page(store, job_id, REPLAY_LINES).withColumn("eos", lit(False)),
    }

    def build_frames(event_type: str) -> DataFrame:
        return events_by_type[event_type].select(
            lit(REPLAY_ORDER.index(event_type)).alias("section"),
            (col("pos") if event_type == WORKFLOW else unix_micros("event_time")).alias(
                "turn"
            ),
            (col("entry_id") if event_type == LOGS else lit(0)).alias("tie"),
            lit(event_type).alias("event_type"),
            "event_id",
            json_frame(event_type, replayed=True).alias("frame"),
        )

    return (
        union_all(map(build_frames, event_types))
        .orderBy("section", "turn", "tie")
        .drop("section", "turn", "tie")
    )


def get_stream_health(store: Warehouse) -> DataFrame:
    """Return per-shard depth, pending and dead-letter counts for the stored status and log streams."""

    def read_acked_streams(get_table: Callable[[str], Table]) -> DataFrame:
        return shards.union_streams(
            lambda event_type: get_table(event_type).read(), ACKED_EVENT_TYPES
        )

    metric_inputs = map(
        read_acked_streams, (store.stream, store.pending, store.dead_letters)
    )
    return shards.metrics(*metric_inputs, store.shards).orderBy(*shards.SHARD_KEY)
