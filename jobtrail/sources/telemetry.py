"""Readers for the landing folder where runtimes, streams and services write their Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobtrail.model import LOGS, CLEANUP_TIMEOUT_SECONDS
from jobtrail.sources.folders import Folder
from jobtrail.sources.payloads import decode_events, decode_log_end_markers
from jobtrail.sources.schemas import STREAM_TABLES, TABLE_SCHEMAS

# Maximum bytes per core that a micro-batch reads from a table, unless a single file is larger.
BATCH_BYTES_PER_CORE = 128 << 20

# These tables can be rate limited because they do not need to be read in sync with another table.
_RATE_LIMITED_TABLES = (
    *STREAM_TABLES.values(),
    "log_chunks",
    "docker_records",
    "k8s_records",
)


@dataclass(frozen=True)
class Telemetry:
    """Reads `<folder>/<table>.parquet`, which may be a single file or a growing folder.

    Files must land in arrival order; row order within and across files that land together does not
    matter as long as they fit into one micro-batch. A backlog of stream entries, log chunks or records
    is processed in batches limited by `BATCH_BYTES_PER_CORE`, or by `files_per_batch` if set.
    `namespace` is the workers' Kubernetes namespace, and `patience_seconds` is the maximum allowed lag
    between a runtime's two feeds.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    namespace: str = "default"
    patience_seconds: float = CLEANUP_TIMEOUT_SECONDS

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all rows that have landed in a table so far."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.path(name), recursiveFileLookup=True
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, starting from its earliest row."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if name in _RATE_LIMITED_TABLES and self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif name in _RATE_LIMITED_TABLES:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        # The file stream source accepts folders and globs, so pass a single file as a glob.
        is_file = Folder(self.spark, self.path(name)).is_file()
        return reader.parquet(self.path(f"{{{name}}}" if is_file else name))

    def entries(self, event_type: str) -> DataFrame:
        """Read the raw entries from all shards of an event stream."""
        return self.table(STREAM_TABLES[event_type])

    def events(self, event_type: str) -> DataFrame:
        """Read and decode the valid entries of an event stream."""
        return decode_events(self.entries(event_type), event_type)

    def log_closings(self) -> DataFrame:
        """Return the end-of-log markers among the log stream's `events`."""
        return decode_log_end_markers(self.entries(LOGS))

    def entry_stream(self, event_type: str) -> DataFrame:
        """Return a streaming DataFrame of the raw entries from all shards of an event stream."""
        return self.stream(STREAM_TABLES[event_type])
