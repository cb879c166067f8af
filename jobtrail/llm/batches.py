"""Helpers for applying Python functions to Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' PYTHONPATH, e.g. when run from a checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller is responsible for bounding group size."""
    _add_package_to_worker_path(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices of items whose `lengths` sum to at most `chunk_size` plus one item."""
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // chunk_size).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = SLICE_BYTES
) -> Batches:
    """Split batches into chunks by the byte length of `column`, using `chunk_slices`."""
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_size
        ):
            yield batch[chunk]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
