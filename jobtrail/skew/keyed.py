"""Per-key top-N selection with map-side limits, and joins that let Spark split skewed partitions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

# Composite key that identifies a job step.
STEP_KEY = ["job_id", "job_type"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Each task shuffles only one row per key."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the last row per key, sorted by `order`. See `first_per_key`."""
    return first_per_key(df, keys, *map(desc, order))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str = "pos",
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_column`.

    Spark applies the per-key limit within each task before the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`. Use `ordered.numbered` for larger limits.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup DataFrame with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. An aggregated input or a subsequent `groupBy`
    on the same keys silently disables this. Adding a hash of the keys as an extra join key gives the join
    its own partitioning, so it can always be split. Spark still broadcasts a small side.
    """
    key_hash = xxhash64(*keys)
    joined = skewed_df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `lookup_df`. Either side may have any number of rows per key."""
    return skew_join(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `lookup_df`, which should have few rows per key."""
    return skew_join(df, lookup_df.select(*keys), keys, "left_anti")


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of `column` over `df` as a scalar subquery, for use in another DataFrame's expressions."""
    return df.select(F.sum(column)).scalar()


def zero_if_null(column: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(column, lit(0))
