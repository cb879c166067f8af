"""Skew-resistant running aggregates over ordered rows per key.

A regular window sorts all rows of a key in one task. This module samples the input to detect hot
keys and range-partitions each of them into slices of roughly equal size. The window runs within
each slice, and one summary row per slice propagates the aggregates across slice boundaries. Other
keys go through the same single shuffle unsplit. Sampling affects only load balance, never results.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from jobtrail.scratch import materialize
from jobtrail.skew.keyed import zero_if_null, skew_join

SLICE_ROWS_SETTING = "spark.jobtrail.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Once this limit is reached, the slice size grows instead of the slice count. This bounds the
# sample and the broadcast summaries regardless of input size.
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class Running:
    """An aggregate of `value` over a key's rows up to the current row. Null values are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    includes_current: bool = True

    @property
    def before(self) -> "Running":
        """The same aggregate, excluding the current row."""
        return replace(self, includes_current=False)

    def along(self, window: WindowSpec) -> Column:
        """Return the running aggregate over an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_current else -1
        )
        return self.aggregate(self.value).over(frame)

    def summary(self, sort_key: Column) -> Column:
        """Return the final aggregate value for a group, which need not be sorted."""
        if self.depends_on_order:
            return max_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


def total(value: Column) -> Running:
    """Return a running sum that defaults to 0 for an empty frame."""
    return Running(
        value, F.sum, lambda local, prefix: zero_if_null(local) + zero_if_null(prefix)
    )


def running_max(value: Column) -> Running:
    """Return a running maximum."""
    return Running(value, F.max, greatest)


def running_min(value: Column) -> Running:
    """Return a running minimum."""
    return Running(value, F.min, least)


def running_last(value: Column) -> Running:
    """Forward-fill the last non-null value. Over a union of fact and probe rows, this is an as-of join."""
    return Running(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


def _coordinates(
    rows: DataFrame, order: Sequence[str], descending: bool
) -> list[Column]:
    """Encode the order columns as integers that sort ascending."""
    sort_columns = []
    for index, name in enumerate(order):
        is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
        encoded = unix_micros(name) if is_timestamp else col(name).cast("long")
        sort_columns.append(
            (bitwise_not(encoded) if descending else encoded).alias(f"p{index}")
        )
    return sort_columns


def _sample_boundaries(points: DataFrame) -> list[dict]:
    """Sample sorted slice boundaries (key hash and sort values) for keys spanning at least two slices."""
    min_rows = int(
        points.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    row_count = points.count()
    if row_count < 2 * min_rows:
        return []
    slice_rows = max(min_rows, row_count // MAX_SLICES)
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sample = sorted(points.sample(fraction=stride / slice_rows, seed=0).collect())
    boundaries = []
    for _, group in groupby(sample, key=lambda point: point.key):
        key_samples = list(group)
        if len(key_samples) >= 2 * stride:
            boundaries += key_samples[stride::stride]
    return [boundary.asDict(recursive=True) for boundary in boundaries]


def _with_slice_ids(rows: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before `_point`, using an unrolled binary search."""
    point_type = rows.schema["_point"].dataType.simpleString()
    slice_id = col("_slice")
    rows = rows.withColumn("_slice", lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        step = 1 << power
        midpoints = from_json(
            lit(json.dumps(boundaries[step - 1 :: 2 * step])), f"array<{point_type}>"
        )
        in_upper_half = (get(midpoints, slice_id) <= col("_point")).eqNullSafe(True)
        rows = rows.withColumn("_slice", slice_id * 2 + in_upper_half.cast("int"))
    return rows


class KeyOrder:
    """Rows prepared for one or more window passes, sorted by `order` per key, that share one shuffle.

    Key and order columns must be non-null. Order columns must be integers, booleans or timestamps
    and together uniquely identify a row within its key. The input is read up to four times, so
    `materialize` it if it is expensive to compute. `group` lists the columns that identify a slice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        key_hash = xxhash64(*keys)
        point_columns = [key_hash.alias("key"), *_coordinates(rows, order, descending)]
        self._keys = self.group = list(keys)
        self._order = [desc(name) if descending else asc(name) for name in order]
        self._point = struct(*point_columns)
        self._is_hot = None
        self.rows = rows
        if boundaries := _sample_boundaries(rows.select(*point_columns)):
            self.group = [*keys, "_slice"]
            self._is_hot = key_hash.isin(*{boundary["key"] for boundary in boundaries})
            sliced = _with_slice_ids(
                rows.withColumn("_point", self._point), boundaries
            ).drop("_point")
            self.rows = sliced.withColumn(
                "_slice", when(self._is_hot, col("_slice")).otherwise(0)
            )

    def scan(self, rows: DataFrame, **aggregates: Running) -> DataFrame:
        """Add running aggregates to `self.rows`, or to the filtered or extended result of a previous scan."""
        window = Window.partitionBy(*self.group).orderBy(*self._order)
        local_aggs = {name: agg.along(window) for name, agg in aggregates.items()}
        if self._is_hot is None:
            return rows.withColumns(
                {
                    name: agg.merge(local_aggs[name], lit(None))
                    for name, agg in aggregates.items()
                }
            )
        return (
            rows.withColumns(local_aggs)
            .join(broadcast(self._carried(rows, aggregates)), self.group, "left")
            .withColumns(
                {
                    name: agg.merge(col(name), col("_carried")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_carried")
        )

    def _carried(self, rows: DataFrame, aggregates: Mapping[str, Running]) -> DataFrame:
        """Compute prefix aggregates over all preceding slices for each slice of a hot key."""
        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = (
            rows.filter(self._is_hot)
            .groupBy(*self.group)
            .agg(
                *(
                    agg.summary(self._point).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prefix_aggs = (
            agg.aggregate(col(name)).over(preceding).alias(name)
            for name, agg in aggregates.items()
        )
        return materialize(
            summaries.select(*self.group, struct(*prefix_aggs).alias("_carried"))
        )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates in a single pass. See `KeyOrder` for input requirements."""
    ordered = KeyOrder(rows, keys, order, descending)
    return ordered.scan(ordered.rows, **aggregates).drop("_slice")


def numbered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "pos",
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each key."""
    return running(rows, keys, order, descending, **{name: total(lit(1))})


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], column: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles (rank ceil(percent * n / 100)) of an integer column per key.

    Nulls are ignored. Unlike the built-in exact percentiles, this does not hold all of a key's
    values in one task's memory.
    """
    value_counts = materialize(
        rows.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    )
    key_counts = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = skew_join(
        running(value_counts, keys, [column], rank=total(col("count"))),
        key_counts,
        keys,
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(col("rank") * 100 >= col("size") * percent, col(column))).alias(
                name
            )
            for name, percent in percentiles.items()
        )
    )
