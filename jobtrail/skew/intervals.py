"""Point-in-interval range joins that avoid a cross join within each key.

Points are 64-bit integers and interval bounds are inclusive. Both operators bin values into grids with
cell sizes of 1, 2, 4, ... and assign each interval to a single grid level. Each point then probes one
cell per level used by its key, which is usually one level and at most 64.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)

from jobtrail.scratch import materialize
from jobtrail.skew.keyed import skew_join, union_all
from jobtrail.skew.ordered import running_min, running

MIN_LONG = -(1 << 63)
MAX_LONG = (1 << 63) - 1


def _highest_bit(number: Column) -> Column:
    return length(F.bin(number)) - 1


def _cell(point_column: str) -> Column:
    """Return the point's cell index at grid level `_level`. Flipping the sign bit preserves ordering."""
    return call_function(
        "shiftrightunsigned", col(point_column).bitwiseXOR(MIN_LONG), col("_level")
    )


def _filter_non_empty(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    return intervals.withColumns({"_start": start, "_end": end}).filter(
        col("_start") <= col("_end")
    )


def _explode_to_grids(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emit each point once per grid level at which an interval with the same key may contain it."""
    grid_bounds = intervals.groupBy(*keys, "_level").agg(
        F.min("_start").alias("_from"), F.max("_end").alias("_to")
    )
    return (
        skew_join(points, grid_bounds, keys)
        .filter(col("_at").between(col("_from"), col("_to")))
        .withColumn("_cell", _cell("_at"))
        .drop("_from", "_to")
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: Column,
    start: Column,
    end: Column,
) -> DataFrame:
    """Inner join points to intervals on `keys` and `start <= at <= end`.

    An interval spans at most three cells, none longer than itself, so it is compared only with nearby points.
    """
    grid_intervals = _filter_non_empty(intervals, start, end).withColumn(
        "_level", _highest_bit(col("_end") - col("_start") + 2)
    )
    cells = grid_intervals.withColumn(
        "_cell", explode(sequence(_cell("_start"), _cell("_end")))
    )
    return (
        skew_join(
            _explode_to_grids(points.withColumn("_at", at), grid_intervals, keys),
            cells,
            [*keys, "_level", "_cell"],
        )
        .filter(col("_at").between(col("_start"), col("_end")))
        .drop("_at", "_start", "_end", "_level", "_cell")
    )


def min_over_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: Column,
    end: Column,
    value_column: str,
) -> DataFrame:
    """Return the minimum `value_column` over the intervals covering each (keys, at), omitting uncovered points.

    The cost is linear even if every interval covers every point. Each interval is assigned to the coarsest
    grid that separates its endpoints, which splits it into a suffix of an even cell and a prefix of
    the following odd cell. A running minimum, computed forwards in even cells and backwards in odd
    cells, therefore includes exactly the intervals that cover each point.
    """
    grid_intervals = _filter_non_empty(intervals, start, end).select(
        *keys, "_start", "_end", value_column
    )
    grid_intervals = materialize(
        grid_intervals.withColumn(
            "_level", _highest_bit(col("_start").bitwiseXOR(col("_end")))
        )
    )
    endpoints = (
        grid_intervals.withColumn("_at", explode(array("_start", "_end")))
        .groupBy(*keys, "_level", "_at")
        .agg(F.min(value_column).alias(value_column))
        .withColumns({"_cell": _cell("_at"), "_is_point": lit(False)})
    )
    probes = _explode_to_grids(
        points.select(*keys, col(at).alias("_at")), grid_intervals, keys
    ).withColumn("_is_point", lit(True))
    is_even_cell = col("_cell").bitwiseAND(1) == 0
    sort_key = when(is_even_cell, col("_at")).otherwise(bitwise_not("_at"))
    scan_input = materialize(
        union_all([endpoints, probes]).withColumn("_step", sort_key)
    )
    scan_result = running(
        scan_input,
        [*keys, "_level", "_cell"],
        ["_step", "_is_point"],
        _least=running_min(col(value_column)),
    )
    return (
        scan_result.filter(col("_is_point") & col("_least").isNotNull())
        .groupBy(*keys, col("_at").alias(at))
        .agg(F.min("_least").alias(value_column))
    )
