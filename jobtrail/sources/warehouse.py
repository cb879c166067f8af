"""The tables and streams that the jobs maintain, all under one root folder."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from jobtrail.model import NUM_SHARDS
from jobtrail.scratch import create_scratch_folder
from jobtrail.skew.keyed import STEP_KEY
from jobtrail.sources.log_index import LogIndex
from jobtrail.sources.schemas import PENDING_SCHEMA
from jobtrail.sources.sharded_stream import ShardedStream
from jobtrail.sources.tables import StreamableTable, KeyedTable, Table

JOB_STATUS_SCHEMA = """
    job_id string, job_type string, status string, image string, cmd string, message string,
    exit_code int, source string, event_id string, updated_at timestamp"""
JOB_WORKFLOW_SCHEMA = """
    job_id string, request_id bigint, created_at timestamp, current_step string, status string,
    requires_copy_job boolean, requires_upload_job boolean, image string, entrypoint array<string>,
    type string, input_dirs string, output_dir string, args array<string>, cpu_limit int,
    memory_limit int, gpu_limit int, number_of_workers int, env array<string>, auid string,
    updated_at timestamp, last_pos int"""
WORKFLOW_HISTORY_SCHEMA = """
    event_id string, job_id string, pos bigint, entry_id bigint, current_step string,
    current_step_status string, workflow_status string, error string, event_time timestamp,
    submitted_at timestamp"""
FLUSH_MARKERS_SCHEMA = (
    "job_id string, job_type string, set_at timestamp, expires_at timestamp"
)
OUTBOX_SCHEMA = """
    job_id string, step string, action string, endpoint string, body string, requested_at timestamp,
    submitted_at timestamp"""
LEDGER_SCHEMA = f"{PENDING_SCHEMA}, as_of timestamp"
DEAD_LETTERS_SCHEMA = """
    origin_id bigint, origin_stream string, reason string, data string, replayable boolean, dead_at timestamp,
    added_at timestamp"""


@dataclass(frozen=True)
class Warehouse:
    """Catalog of the tables under `root`. A table is created on first write and reads as empty until then."""

    spark: SparkSession
    root: str
    shards: int = NUM_SHARDS
    batch: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def for_batch(self, label: str) -> "Warehouse":
        """Return a batch-scoped view of the warehouse for idempotent retries.

        The view excludes writes made under its label and writes to each table at most once, so a retry
        computes the same rows as the first attempt and commits only the missing writes.
        """
        return replace(self, batch=label)

    def path(self, name: str) -> str:
        """Return the path of a table, model or checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        lookup_by: str | None = None,
    ) -> Table:
        """Return a job-specific append-only table."""
        return Table(
            self.spark,
            self.path(name),
            schema,
            self.batch,
            partition_by,
            sort_by,
            lookup_by,
        )

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], newest_by: str | None = None
    ) -> KeyedTable:
        """Return a job-specific table that supports upserts."""
        return KeyedTable(
            self.spark, self.path(name), schema, keys, self.batch, newest_by
        )

    def followed_table(self, name: str, schema: str) -> StreamableTable:
        """Return an append-only table that other jobs read as a stream."""
        return StreamableTable(self.spark, self.path(name), schema, self.batch)

    def stream(self, event_type: str) -> ShardedStream:
        """Return the status, log or workflow stream."""
        return ShardedStream(
            self.spark,
            self.path(f"streams/{event_type}"),
            event_type,
            self.shards,
            self.batch,
        )

    def dead_letters(self, event_type: str) -> Table:
        """Return a stream's dead-letter table."""
        return self.table(f"dead_letters/{event_type}", DEAD_LETTERS_SCHEMA)

    def pending(self, event_type: str) -> KeyedTable:
        """Return the ledger of a stream's delivered but unacknowledged entries."""
        return self.keyed_table(
            f"pending/{event_type}", LEDGER_SCHEMA, ["entry_id", "consumer"]
        )

    @property
    def job_status(self) -> KeyedTable:
        """The latest status of each step. Only a strictly newer report replaces a stored one."""
        return self.keyed_table(
            "job_status", JOB_STATUS_SCHEMA, STEP_KEY, newest_by="updated_at"
        )

    @property
    def job_workflow(self) -> KeyedTable:
        """Each run's request, its current step and the number of events it has emitted."""
        return self.keyed_table("job_workflow", JOB_WORKFLOW_SCHEMA, ["job_id"])

    @property
    def workflow_history(self) -> Table:
        """Deduplicated workflow events. Those ingested from a stream have an `entry_id` but no `submitted_at`."""
        return self.table(
            "workflow_history", WORKFLOW_HISTORY_SCHEMA, lookup_by="job_id"
        )

    @property
    def log_index(self) -> LogIndex:
        """The index of log lines."""
        return LogIndex(self.spark, self.path("log_index"), self.batch)

    @property
    def flush_markers(self) -> KeyedTable:
        """Markers for steps whose logs are known to be fully persisted. A marker never replaces a newer one."""
        return self.keyed_table(
            "flush_markers", FLUSH_MARKERS_SCHEMA, STEP_KEY, newest_by="set_at"
        )

    @property
    def outbox(self) -> StreamableTable:
        """Requests for the control plane to start a step or to remove its container."""
        return self.followed_table("outbox", OUTBOX_SCHEMA)
