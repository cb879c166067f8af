"""Stage intermediate tables in the shared checkpoint folder so that they survive executor loss."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobtrail.scratch import create_scratch_folder, scratch_scope

# While staging, clean up shuffle files as soon as the table is written and keep Arrow batches sent to Python small.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# A join's hash table cannot spill, and can take up to roughly 10 times its shuffle size in memory.
HASH_JOIN_BYTES = 16 << 20

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, previous_settings)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)(.?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Prefer shuffled hash joins when no partition on one side exceeds `HASH_JOIN_BYTES`. Larger joins use sort-merge.

    AQE only converts a join if the advisory size for coalescing partitions is also within that limit.
    """
    advisory_size = min(
        _parse_byte_size(spark.conf.get(PARTITION_SIZE_SETTING, str(HASH_JOIN_BYTES))),
        HASH_JOIN_BYTES,
    )
    return _temporary_settings(
        spark,
        {
            HASH_JOIN_SETTING: str(HASH_JOIN_BYTES),
            PARTITION_SIZE_SETTING: str(advisory_size),
        },
    )


def _write_and_reload(
    df: DataFrame, folder: str, options: Mapping[str, str]
) -> DataFrame:
    spark = df.sparkSession
    with _temporary_settings(spark, STAGING_SETTINGS):
        df.write.mode("append").options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stage(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back. Spark cleans up the upstream shuffle files immediately."""
    return _write_and_reload(
        df, create_scratch_folder(df.sparkSession, "stage"), options or {}
    )


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, then release any intermediate tables it staged."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope():
        return _write_and_reload(compute(), folder, {})
