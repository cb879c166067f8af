"""Parquet sinks with idempotent batch writes.

Plain Parquet has neither transactions nor MERGE. Each write therefore goes to a hidden staging folder
and is committed atomically with a single rename. The commit name includes the label of the batch that
wrote it, which lets a replayed batch skip writes it has already committed. Committed files are never
modified or deleted; `retired_folders` lists the ones that are no longer read.

As with streaming checkpoints, the storage must support atomic folder renames. Within an application,
writes are serialized. Concurrent appends from different applications are all retained; any write that
would supersede a concurrent one fails.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

from jobtrail.skew.keyed import semi_join, anti_join, last_per_key
from jobtrail.sources.folders import Folder

# Micro-batches produce many small files. This many commits of one generation are compacted into one of the next,
# so both write amplification and the number of folders a reader opens grow only logarithmically.
COMMITS_PER_COMPACTION = 16

# Tables with a lookup column are sorted by its hash and use small Parquet pages for fine-grained page skipping.
LOOKUP_BUCKETS = 1 << 14
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": str(16 << 10),
}

_write_locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


class ConcurrentWriteError(OSError):
    """Another application wrote to the table concurrently. This write was not committed and can be retried."""


class Commit(NamedTuple):
    """A committed folder covering all versions from `since` through `version`."""

    version: int
    since: int
    label: str

    def __str__(self) -> str:
        return f"{self.version:010d}-{self.since}-{self.label}"

    @property
    def generation(self) -> int:
        """The number of compactions this commit's rows have been through."""
        return int(log(self.version - self.since + 1, COMMITS_PER_COMPACTION))

    def covers(self, other: "Commit") -> bool:
        """Return whether this commit supersedes `other`."""
        return self.since <= other.version < self.version

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, since, label = name.removeprefix("commit=").split("-", 2)
        return cls(int(version), int(since), label)


class Table:
    """An append-oriented Parquet table.

    With a `batch` label, reads exclude that batch's writes, and the batch can write at most once.
    With `lookup_by`, lookups on that column read only the Parquet pages that may contain matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        batch: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        lookup_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(
            f"{schema}, _bucket int" if lookup_by else schema
        )
        self._batch = batch
        self._partition_by = list(partition_by)
        self._layout = [*partition_by, *sort_by]
        self._lookup_by = lookup_by
        self._lock = _write_locks[path]

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the result."""
        return self._scan(self._commits()).drop("commit", "_bucket")

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return max((commit.version for commit in self._commits()), default=0)

    def has_batch(self) -> bool:
        """Return whether this batch has already committed its write."""
        return self._has_batch(self._published())

    def lookup(self, wanted: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows that match `wanted` on `join_keys`."""
        return self._rows_like(wanted, join_keys, self._commits()).drop(
            "commit", "_bucket"
        )

    def absent(
        self, rows: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> DataFrame:
        """Return the input rows whose key is not in the table.

        `rising` names a column that is determined by the key and tends to increase across batches. Stored
        rows below its minimum in `rows` cannot match, so files containing only such rows are skipped.

        A direct anti join could broadcast only the table side. Running a semi join first lets Spark
        broadcast a small batch instead, which avoids shuffling a large table.
        """
        if not self.version():
            return rows
        existing_df = self.lookup(rows, keys)
        if rising:
            existing_df = existing_df.filter(
                (col(rising) >= _least(rows, rising)) | col(rising).isNull()
            )
        return anti_join(rows, existing_df, keys)

    def append(self, rows: DataFrame) -> None:
        """Append rows, dropping columns that are not in the table schema."""
        with self._lock:
            if not self._has_batch(known_commits := self._published()):
                label = self._batch or f"write-{uuid.uuid4().hex[:8]}"
                self._publish(
                    self._arranged(rows), label, self._compacted(known_commits)
                )

    def append_absent(
        self, rows: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> None:
        """Append only the rows whose key is not in the table; see `absent`."""
        with self._lock:
            self.append(self.absent(rows, keys, rising))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Use `rewrite` if they come from a table with concurrent appends."""
        self.rewrite(lambda _: rows)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with `transform` applied to its rows. Concurrent appends are preserved."""
        with self._lock:
            if not self._has_batch(known_commits := self._published()):
                self._publish(
                    self._arranged(transform(self.read())),
                    self._batch or "replace",
                    known_commits,
                    since=0,
                )

    def retired_folders(self) -> list[str]:
        """List the folders that new readers no longer use, for the storage cleanup policy to reclaim."""
        published = self._published()
        return [
            self._folder_of(commit)
            for commit in sorted(set(published) - set(_get_active_commits(published)))
        ]

    def _folder_of(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit}"

    def _published(self) -> list[Commit]:
        names = Folder(self.spark, self.path).names()
        return sorted(
            Commit.parse(name) for name in names if name.startswith("commit=")
        )

    def _commits(self) -> list[Commit]:
        return _get_active_commits(
            [commit for commit in self._published() if commit.label != self._batch]
        )

    def _has_batch(self, commits: Sequence[Commit]) -> bool:
        return any(commit.label == self._batch for commit in commits)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, with each row's commit name in the `commit` column."""
        schema = StructType(list(self.schema)).add("commit", "string")
        if not commits:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder_of, commits)).select(*schema.names)

    def _bucket(self) -> Column:
        lookup_col = col(self._lookup_by).cast(self.schema[self._lookup_by].dataType)
        return pmod(F.hash(lookup_col), lit(LOOKUP_BUCKETS))

    def _rows_like(
        self, wanted: DataFrame, join_keys: Sequence[str], commits: Sequence[Commit]
    ) -> DataFrame:
        existing_df = self._scan(commits)
        if not commits:
            return existing_df
        if self._lookup_by in join_keys:
            buckets = wanted.agg(collect_set(self._bucket())).first()[0]
            existing_df = existing_df.filter(
                f"_bucket IN ({','.join(map(str, buckets))})" if buckets else "false"
            )
        return semi_join(existing_df, wanted, join_keys)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Apply the write layout. Sorted ranges give evenly sized files whose statistics enable data skipping."""
        if self._lookup_by:
            return (
                rows.withColumn("_bucket", self._bucket())
                .select(*self.schema.names)
                .sortWithinPartitions("_bucket")
            )
        rows = rows.select(*self.schema.names)
        if self._layout == self._partition_by:
            return rows
        return rows.repartitionByRange(*self._layout).sortWithinPartitions(
            *self._layout
        )

    def _publish(
        self,
        rows: DataFrame,
        label: str,
        known_commits: Sequence[Commit],
        since: int | None = None,
    ) -> None:
        """Commit `rows` as the next version after `known_commits`.

        Writers recheck for conflicts after their own rename, so at least one of two conflicting writers detects it.
        """
        version = max((commit.version for commit in known_commits), default=0) + 1
        new_commit = Commit(version, version if since is None else since, label)
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        writer = rows.to(self.schema).write.options(
            **(_SMALL_PAGE_OPTIONS if self._lookup_by else {})
        )
        writer.partitionBy(*self._partition_by).parquet(staging_path)

        def has_conflict() -> bool:
            return any(
                self._clashes(new_commit, other)
                for other in set(self._published()) - {*known_commits, new_commit}
            )

        staging = Folder(self.spark, staging_path)
        target = Folder(self.spark, self._folder_of(new_commit))
        if not target.names() and not has_conflict():
            staging.rename(target)
            # If the target was created concurrently, the rename moves the staging folder inside it.
            if staging_path.rpartition("/")[2] not in target.names():
                if not has_conflict():
                    return
                target.rename(staging)
        raise ConcurrentWriteError(f"another application has written to {self.path}")

    def _clashes(self, commit: Commit, other: Commit) -> bool:
        """Return whether two concurrent commits conflict."""
        both_rewrite = commit.since < commit.version and other.since < other.version
        return both_rewrite or commit.covers(other) or other.covers(commit)

    def _compactable(self, commits: list[Commit]) -> list[Commit]:
        return commits

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits)

    def _compacted(self, commits: list[Commit]) -> list[Commit]:
        """Compact the latest commits while enough share a generation, and return the updated commit list."""
        while (
            len(
                recent := self._compactable(_get_active_commits(commits))[
                    -COMMITS_PER_COMPACTION:
                ]
            )
            == COMMITS_PER_COMPACTION
        ):
            if recent[0].generation > recent[-1].generation:
                break
            merged_df = self._merged(
                recent := _get_commits_from_version(
                    _get_active_commits(commits), recent[0].since
                )
            )
            # The row hash spreads a hot key across several tasks.
            range_cols = ("_bucket", F.hash(*merged_df.columns))
            balanced_df = (
                merged_df.repartitionByRange(*range_cols)
                if self._lookup_by
                else merged_df.hint("rebalance")
            )
            self._publish(
                self._arranged(balanced_df), "compact", commits, since=recent[0].since
            )
            commits = self._published()
        return commits


def _least(rows: DataFrame, column: str) -> Column:
    """Return the minimum of an integer or timestamp column as a literal, for Parquet predicate pushdown."""
    if isinstance(rows.schema[column].dataType, TimestampType):
        return timestamp_micros(
            _least(rows.select(unix_micros(column).alias(column)), column)
        )
    return lit(rows.agg(F.min(column)).first()[0]).cast("long")


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active: list[Commit] = []
    rewrite = None
    for commit in reversed(commits):
        if not (rewrite and rewrite.covers(commit)):
            active.append(commit)
            rewrite = commit if commit.since < commit.version else rewrite
    return active[::-1]


def _get_commits_from_version(commits: list[Commit], version: int) -> list[Commit]:
    """Return the commits from `version` onward, keeping concurrent commits with the same version together."""
    selected = [commit for commit in commits if commit.version >= version]
    return (
        selected
        if selected[0].since >= version
        else _get_commits_from_version(commits, selected[0].since)
    )


class StreamableTable(Table):
    """A table that other jobs read as a stream."""

    def stream(self) -> DataFrame:
        """Stream all rows, starting from the earliest. Each micro-batch reads whole commits."""
        Folder(self.spark, self.path).create()
        schema = StructType(list(self.schema)).add("commit", "string")
        partition_cols = ["commit", *self._partition_by]
        ordered_fields = [
            schema[name]
            for name in (
                *(n for n in schema.names if n not in partition_cols),
                *partition_cols,
            )
        ]
        return (
            self.spark.readStream.schema(StructType(ordered_fields))
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def _compactable(self, commits: list[Commit]) -> list[Commit]:
        """Disable compaction, since streaming readers would treat rewritten files as new rows."""
        return []


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. Updates append only the changed rows.

    By default the most recently written row is current. With `newest_by`, the row with the greatest value
    in that column is current and ties go to the earliest write, so stale updates never take effect.
    A tombstone deletes rows up to and including its own value. Lookups that include the first key column
    are pruned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batch: str | None = None,
        newest_by: str | None = None,
    ):
        super().__init__(
            spark, path, f"{schema}, _deleted boolean", batch, lookup_by=keys[0]
        )
        self.keys = list(keys)
        self._newest_by = newest_by

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self._commits()
        return _drop_tombstones(self._winners(self._scan(commits), commits))

    def lookup(
        self, wanted: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match `wanted` on `join_keys`, a subset of the key columns (default: all).

        Rows are filtered before their versions are deduplicated, which avoids shuffling the table.
        """
        commits = self._commits()
        return _drop_tombstones(
            self._winners(
                self._rows_like(wanted, join_keys or self.keys, commits), commits
            )
        )

    def upsert(self, rows: DataFrame, delete_if: Column | None = None) -> None:
        """Insert or update one row per key; rows matching `delete_if` delete their key instead."""
        self.append(
            rows.withColumn("_deleted", lit(False) if delete_if is None else delete_if)
        )

    def revise(self, stored: DataFrame, rows: DataFrame) -> None:
        """Replace the `stored` subset of the table with `rows`, writing only the differences."""
        values = struct(*stored.drop(*self.keys).columns)
        old_df = stored.select(*self.keys, values.alias("old"))
        new_df = rows.select(*self.keys, values.alias("new"))
        changed_df = old_df.join(new_df, self.keys, "full").filter(
            ~col("new").eqNullSafe(col("old"))
        )
        self.upsert(
            changed_df.select(*self.keys, "new.*", "new"), delete_if=col("new").isNull()
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with `transform` applied to its rows. The result must have unique keys."""
        super().rewrite(lambda rows: transform(rows).withColumn("_deleted", lit(False)))

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        latest_df = self._winners(self._scan(commits), commits)
        # A tombstone is needed only while an earlier commit may still contain its key.
        return (
            latest_df.filter(~col("_deleted")) if commits[0].since <= 1 else latest_df
        )

    def _winners(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) > 1:
            version = substring_index("commit", "-", 1).cast("long")
            order_cols = (
                [self._newest_by, "_deleted", -version]
                if self._newest_by
                else [version]
            )
            df = last_per_key(df, self.keys, *order_cols)
        return df.select(*self.schema.names)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_deleted", "_bucket")
