"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet, which truncates their lineage and lets them survive
executor loss. Only the uniquely named folders created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["_ScratchFolder"] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. It must be configured except in local mode, which defaults to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtrail-"))
    return sc.getCheckpointDir()


class _ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.location = (
            f"{shared_root(spark).rstrip('/')}/jobtrail-{purpose}-{uuid.uuid4().hex}"
        )
        super().__init__(spark, self.location)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = _ScratchFolder(spark, purpose)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back, to avoid recomputation or truncate lineage.

    The result is bound to `spark`, which defaults to the session of `rows`. Filters on `partition_by` use partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)
