"""An event stream stored as Parquet and partitioned by shard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from jobtrail.functions.ids import shard_of
from jobtrail.model import NUM_SHARDS
from jobtrail.sources.payloads import decode_events, encode_event
from jobtrail.sources.tables import Commit, StreamableTable, Table

# `seq` identifies an event's source row, and `part` distinguishes events from the same row.
_SCHEMA = (
    "entry_id bigint, added_at timestamp, seq bigint, part int, data string, shard int"
)


class ShardedStream(StreamableTable):
    """Producers `publish` typed events; consumers read JSON entries in `entry_id` order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_type: str,
        shards: int = NUM_SHARDS,
        batch: str | None = None,
    ):
        super().__init__(
            spark, path, _SCHEMA, batch, partition_by=["shard"], sort_by=["entry_id"]
        )
        self.event_type = event_type
        self.shards = shards

    def publish(
        self, events: DataFrame, order: Sequence[str] = ("seq", "part")
    ) -> None:
        """Append events, sharded by job ID. Events must also include `added_at`, `seq` and `part`.

        Entry IDs increase monotonically with `order` but may have gaps, so each task can assign them
        independently. Range partitioning requires an extra scan of `events`.
        """
        with self._lock:
            snapshot = self._published()
            if not self._has_batch(snapshot):
                entries = (
                    events.repartitionByRange(*order)
                    .sortWithinPartitions(*order)
                    .withColumn(
                        "entry_id",
                        monotonically_increasing_id() + self.high_water() + 1,
                    )
                    .withColumns(
                        {
                            "shard": shard_of("job_id", self.shards),
                            "data": encode_event(self.event_type),
                        }
                    )
                )
                self._publish(self._arranged(entries), self._batch or "write", snapshot)

    def load(self, entries: DataFrame) -> None:
        """Idempotently import raw entries from an external stream, preserving their IDs and shards."""
        self.append_absent(
            entries.withColumns({"seq": col("entry_id"), "part": lit(0)}),
            ["entry_id"],
            "entry_id",
        )

    def high_water(self) -> int:
        """Return the high-water mark: the maximum entry ID, or 0 for an empty stream."""
        for commit in reversed(self._commits()):
            if (
                max_entry_id := self._scan([commit]).agg(F.max("entry_id")).first()[0]
            ) is not None:
                return max_entry_id
        return 0

    def read(self) -> DataFrame:
        """Return the entries that have not been trimmed."""
        return self._untrimmed(super().read())

    def stream(self) -> DataFrame:
        """Stream existing and new entries, excluding those trimmed before the reader started."""
        return self._untrimmed(super().stream())

    def events(self) -> DataFrame:
        """Return all valid entries as decoded events."""
        return decode_events(self.read(), self.event_type)

    def entry_stream(self) -> DataFrame:
        """Stream entries from all shards, starting at the earliest offset."""
        return self.stream().select("entry_id", "added_at", "shard", "data")

    def trim(self, offsets: DataFrame) -> None:
        """Logically delete each `shard`'s entries up to and including its `position`.

        Existing files are unchanged, so reader offsets remain valid.
        """
        self._trims().append(offsets)

    def retired_folders(self) -> list[str]:
        """List the per-commit shard directories that contain only trimmed entries."""
        partitions = (
            self._scan(self._commits())
            .groupBy("commit", "shard")
            .agg(F.max("entry_id").alias("entry_id"))
        )
        trimmed_partitions = partitions.exceptAll(self._untrimmed(partitions)).collect()
        return sorted(
            f"{self.path}/commit={commit}/shard={shard}"
            for commit, shard, _ in trimmed_partitions
        )

    def _trims(self) -> Table:
        return Table(self.spark, f"{self.path}_trims", "shard int, position bigint")

    def _untrimmed(self, entries: DataFrame) -> DataFrame:
        if self._trims().version():
            for shard, offset in (
                self._trims().read().groupBy("shard").agg(F.max("position")).collect()
            ):
                entries = entries.filter(
                    (col("shard") != shard) | (col("entry_id") > offset)
                )
        return entries

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).sortWithinPartitions(*self._layout)

    def _clashes(self, commit: Commit, other: Commit) -> bool:
        """Always report a conflict, because concurrent producers would assign duplicate entry IDs."""
        return True
