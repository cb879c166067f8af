"""Corpus-wide aggregation over keys that are too numerous to shuffle as rows, such as all n-grams.

Texts are packed into compressed blocks. Each block is pre-aggregated, so even a hot key is shuffled only once
per block. A block's sorted keys are range-partitioned into one slice per shard, and the totals are returned
in the same order, without the keys.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from jobtrail.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    map_groups,
    find_run_starts,
    split_batches,
)
from jobtrail.llm.staging import stage

BLOCK_BYTES = 2 << 20
KEYS_PER_SHARD = 1 << 20
OWNED = "owned"
_OVERFLOW_MARKER = 255
_SLICE_KEY = ["shard", "block", "kind"]

# Rows are about 1 MB each and already compressed. Small row groups keep memory usage low on read.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(value: pa.Scalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, without copying the values."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def _pack_batches(batches: Batches) -> Batches:
    def flush_block(kind: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffers.pop(kind)).drop_columns("kind")
        return pa.record_batch(
            [[kind], [table.nbytes], [serialize_table(table)]],
            names=["kind", "n_bytes", "texts"],
        )

    buffers: dict[int, list[pa.RecordBatch]] = {}
    for batch in split_batches(batches, "text", BLOCK_BYTES // 8):
        for kind in pc.unique(batch["kind"]).to_pylist():
            buffers.setdefault(kind, []).append(
                batch.filter(pc.equal(batch["kind"], kind))
            )
            if sum(chunk.nbytes for chunk in buffers[kind]) >= BLOCK_BYTES:
                yield flush_block(kind)
    yield from map(flush_block, list(buffers))


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack rows with a `text` and a numeric `kind` into staged (block, kind, n_bytes, texts), one kind per block."""
    blocks_df = map_batches(df, _pack_batches, "kind long, n_bytes long, texts binary")
    return stage(
        blocks_df.select(monotonically_increasing_id().alias("block"), "*"),
        LARGE_ROW_WRITE_OPTIONS,
    )


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start offset of each distinct key in sorted order."""
    order = np.argsort(keys)
    return order, find_run_starts(keys[order])


def dense_key_indices(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's dense rank (its row index in a totals table), given the output of `sort_and_group_keys`."""
    indices = np.empty(len(order), np.int64)
    indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return indices


def _encode_compact_ints(
    name: str, values: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode slices of int64 values at one byte per value, with an overflow column for the few that do not fit."""
    encoded = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype(np.uint8)
    overflow = np.flatnonzero(encoded == _OVERFLOW_MARKER)
    return {
        name: unflatten_bytes(encoded, offsets),
        f"{name}_large": unflatten_bytes(
            values[overflow], np.searchsorted(overflow, offsets)
        ),
    }


def measure(table: pa.Table, name: str) -> np.ndarray:
    """Decode the int64 values of one measure, such as the totals for a block's keys in key order."""
    encoded = flatten_bytes(table[name])[0]
    values = encoded.astype(np.int64)
    values[encoded == _OVERFLOW_MARKER] = flatten_bytes(table[f"{name}_large"])[0].view(
        np.int64
    )
    return values


def _slice_schema(measures: Iterable[str]) -> str:
    return "shard int, block long, kind long, " + ", ".join(
        f"{name} binary, {name}_large binary" for name in measures
    )


@dataclass(frozen=True)
class BlockAggregation:
    """A keyed aggregation across blocks. `observe(texts, kind)` returns a block's uniformly hashed uint64 keys
    and, for each of the `reducers`, an int64 array of the same length.

    Totals for a measure in `only_for` are returned only to blocks of the given kind. `with_owners` adds the `OWNED`
    measure, which is 1 in exactly one of the blocks containing a key, chosen from those with the highest kind.
    """

    observe: Callable[[pa.Table, int], tuple[np.ndarray, Mapping[str, np.ndarray]]]
    reducers: Mapping[str, np.ufunc]
    bytes_per_key: float
    only_for: Mapping[str, int] = field(default_factory=dict)
    with_owners: bool = False

    def totals(self, blocks_df: DataFrame, name: str = "totals") -> DataFrame:
        """Return the kind and a serialized table of global totals for each block that has keys; see `measure`."""
        estimated_keys = (
            blocks_df.select(F.sum("n_bytes")).first()[0] or 0
        ) / self.bytes_per_key
        num_partitions = int(
            blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = num_partitions * (
            1 + int(estimated_keys / KEYS_PER_SHARD / num_partitions)
        )
        pre_aggregate = partial(self._ask, shards=shards)
        partials_df = map_batches(
            blocks_df, pre_aggregate, f"{_slice_schema(self.reducers)}, keys binary"
        )
        partitioned_df = partials_df.repartitionById(num_partitions, "shard")
        measures = [*self.reducers, OWNED] if self.with_owners else self.reducers
        totals_df = map_groups(
            partitioned_df, "shard", self._answer, _slice_schema(measures)
        )
        for measure_name, kind in self.only_for.items():
            for column in (measure_name, f"{measure_name}_large"):
                totals_df = totals_df.withColumn(
                    column, when(col("kind") == kind, col(column)).otherwise(b"")
                )
        block_totals_df = map_groups(
            totals_df, "block", self._gather, "block long, kind long, totals binary"
        )
        return stage(block_totals_df, LARGE_ROW_WRITE_OPTIONS).toDF(
            "block", "kind", name
        )

    def _ask(self, batches: Batches, shards: int) -> Batches:
        for row in iter_rows(batches):
            keys, values = self.observe(
                deserialize_table(row["texts"]), row["kind"].as_py()
            )
            if not len(keys):
                continue
            order, starts = sort_and_group_keys(keys)
            distinct_keys = keys[order[starts]]
            shard_ids = (((distinct_keys >> 32) * shards) >> 32).astype(np.int32)
            shard_starts = find_run_starts(shard_ids)
            offsets = np.append(shard_starts, len(shard_ids))
            partials = {
                "shard": shard_ids[shard_starts],
                **{
                    name: pa.repeat(row[name], len(shard_starts))
                    for name in ("block", "kind")
                },
            }
            for name, reducer in self.reducers.items():
                partials |= _encode_compact_ints(
                    name, reducer.reduceat(values[name][order], starts), offsets
                )
            yield pa.record_batch(
                partials | {"keys": unflatten_bytes(distinct_keys, offsets)}
            )

    def _answer(self, partials: pa.Table) -> pa.Table:
        if self.with_owners:
            partials = partials.sort_by("kind")
        keys, offsets = flatten_bytes(partials["keys"])
        order, starts = sort_and_group_keys(keys.view(np.uint64))
        key_indices = dense_key_indices(order, starts)
        columns = {name: partials[name] for name in _SLICE_KEY}
        for name, reducer in self.reducers.items():
            totals = reducer.reduceat(measure(partials, name)[order], starts)
            columns |= _encode_compact_ints(
                name, totals[key_indices], offsets // totals.itemsize
            )
        if self.with_owners:
            owner_flags = np.zeros_like(key_indices)
            owner_flags[np.maximum.reduceat(order, starts)] = 1
            columns |= _encode_compact_ints(
                OWNED, owner_flags, offsets // owner_flags.itemsize
            )
        return pa.table(columns)

    def _gather(self, slices: pa.Table) -> pa.Table:
        totals = slices.sort_by("shard").drop_columns(_SLICE_KEY)
        return pa.table(
            {
                "block": slices["block"][:1],
                "kind": slices["kind"][:1],
                "totals": [serialize_table(totals)],
            }
        )
