"""Exact substring deduplication using the maximal repeats of a suffix array.

The corpus is partitioned into zones that share no window of `min_length` bytes (`repeat_zones`). Each task builds
the enhanced suffix array for a batch of zones and finds the repeat groups in its LCP interval tree
(`suffix_array`). All but the first occurrence of each group are then removed from their documents. To list the
groups themselves, repeats that were split at zone boundaries are merged again (`repeat_chains`).
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from jobtrail.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    map_groups,
    split_batches,
)
from jobtrail.llm.columns import DOCUMENT_KEY, document_key_columns, or_empty
from jobtrail.llm.repeat_chains import extend_to_maximal_repeats
from jobtrail.llm.repeat_zones import (
    ORIGIN_SCHEMA,
    ORIGIN_COLUMNS,
    Zones,
    partition_into_zones,
)
from jobtrail.llm.staging import stage, stage_result
from jobtrail.llm.suffix_array import build_suffix_buckets
from jobtrail.skew.keyed import skew_join, union_all

MIN_LENGTH = 100
MAX_RUNS_PER_ANCHOR = 32
SUFFIX_ARRAY_BYTES = 1 << 19

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _to_binary_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = or_empty(text_column)
    return docs.select(
        *document_key_columns(col(id_column).cast("long"), text),
        text.cast("binary").alias("text"),
    )


def _build_zones(documents: DataFrame, min_length: int, crowd: int) -> Zones:
    if min_length < 1 or crowd < 2:
        raise ValueError("min_length must be positive and crowd at least 2")
    return partition_into_zones(
        documents.filter("doc_id IS NOT NULL"), min_length, crowd
    )


def _apply_to_zone_batches(
    pieces: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to batches of whole zones, targeting an average of `SUFFIX_ARRAY_BYTES` per batch."""
    num_batches = (
        1
        + (pieces.select(F.sum(F.length("text"))).first()[0] or 0) // SUFFIX_ARRAY_BYTES
    )
    num_batches = max(
        num_batches,
        4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return map_groups(
        pieces.withColumn("zone", pmod(xxhash64("zone"), lit(num_batches))),
        "zone",
        func,
        schema,
    )


def _deduplicate_and_sort(pieces: pa.Table) -> pa.Table:
    """Deduplicate segments and sort them so that positions in the concatenated bytes follow corpus order."""
    key_columns = [*DOCUMENT_KEY, "start"]
    pieces = pieces.sort_by([(column, "ascending") for column in key_columns])
    key_changed = np.any(
        [np.diff(pieces[column].to_numpy()) != 0 for column in key_columns], axis=0
    )
    return pieces.filter(np.append(True, key_changed))


def _to_document_offsets(
    pieces: pa.Table,
    offsets: np.ndarray,
    columns: list[str],
    positions: list,
    lengths: list,
) -> pa.Table:
    """Map positions in the concatenated bytes to their segment's `columns`, document offset `start`, and `length`."""
    position_array = np.array(positions, np.int64)
    rows = np.searchsorted(offsets, position_array, "right") - 1
    starts = position_array - offsets[rows] + pieces["start"].to_numpy()[rows]
    occurrences = (
        pieces.select(columns).take(rows).append_column("start", pa.array(starts))
    )
    return occurrences.append_column("length", pa.array(lengths, pa.int64()))


def _all_occurrences(pieces: pa.Table, min_length: int) -> pa.Table:
    pieces = _deduplicate_and_sort(pieces)
    data, offsets = flatten_bytes(pieces["text"])
    positions, lengths, group_ids = [], [], []
    for bucket in build_suffix_buckets(data, offsets, min_length):
        for length, low, high in bucket.maximal_repeats(min_length):
            positions += bucket.positions[low:high]
            lengths += [length] * (high - low)
            group_ids += [
                hashlib.sha256(data[positions[-1] : positions[-1] + length]).hexdigest()
            ] * (high - low)
    occurrences = _to_document_offsets(
        pieces, offsets, ORIGIN_COLUMNS, positions, lengths
    )
    return occurrences.append_column("group_id", pa.array(group_ids, pa.string()))


def _duplicate_occurrences(pieces: pa.Table, min_length: int) -> pa.Table:
    """Return all but the first occurrence of each group. For nested groups, report only the longest at each position."""
    pieces = _deduplicate_and_sort(pieces)
    data, offsets = flatten_bytes(pieces["text"])
    positions, lengths = [], []
    for bucket in build_suffix_buckets(data, offsets, min_length):
        remaining_ranks = list(range(len(bucket.positions)))
        for length, low, high in bucket.maximal_repeats(min_length):
            group_slice = slice(
                bisect_left(remaining_ranks, low), bisect_left(remaining_ranks, high)
            )
            first, *duplicates = sorted(
                remaining_ranks[group_slice], key=bucket.positions.__getitem__
            )
            remaining_ranks[group_slice] = [first]
            positions += [bucket.positions[rank] for rank in duplicates]
            lengths += [length] * len(duplicates)
    return _to_document_offsets(pieces, offsets, DOCUMENT_KEY, positions, lengths)


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    crowd: int = MAX_RUNS_PER_ANCHOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (group_id, length, doc_id, start) for all occurrences of maximal repeats of at least `min_length` bytes.

    `group_id` is the SHA-256 of the repeated bytes, and `start` is a zero-based UTF-8 byte offset. No returned
    repeat can be extended in either direction without losing an occurrence. Every repeated substring of
    `min_length` bytes has a group: the longest repeat present at all of its occurrences. If all such substrings
    of a repeat also occur elsewhere, it covers no additional bytes and is returned only if it lies within a
    single zone. Nulls, duplicate rows and other edge cases are handled as in `remove_repeats`.
    """
    documents = _to_binary_documents(docs, id_column, text_column)
    zones = _build_zones(documents, min_length, crowd)
    schema = f"{ORIGIN_SCHEMA}, start long, length long, group_id string"
    occurrences = _apply_to_zone_batches(
        zones.pieces, partial(_all_occurrences, min_length=min_length), schema
    )
    for mirrors in reversed(zones.mirrors):
        occurrences = stage(occurrences)
        source_repeats = occurrences.selectExpr(
            "model AS mirror_of", "start - model_start AS shift", "length", "group_id"
        )
        mirrored = skew_join(
            mirrors.drop("length"),
            source_repeats.filter("mirror_of IS NOT NULL"),
            ["mirror_of"],
        )
        occurrences = occurrences.unionByName(
            mirrored.withColumn("start", expr("start + shift")).drop(
                "mirror_of", "shift"
            )
        )
    return extend_to_maximal_repeats(
        occurrences.select("group_id", "length", *DOCUMENT_KEY, "start"), documents
    )


def _repeats_per_document(
    documents: DataFrame, min_length: int, crowd: int
) -> DataFrame:
    zones = _build_zones(documents, min_length, crowd)
    schema = "doc_id long, text_hash long, start long, length long"
    duplicates = _apply_to_zone_batches(
        zones.pieces, partial(_duplicate_occurrences, min_length=min_length), schema
    )
    # A mirror's source segment is itself a second occurrence, so both are removed in full.
    spans = union_all(
        [
            duplicates,
            *(mirrors.select(*duplicates.columns) for mirrors in zones.mirrors),
        ]
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "length"))).alias("repeats")
    )


def _remove_spans(
    text: bytes, starts: list[int], lengths: list[int]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove repeats, which must be sorted by start, from `text`. Return the remaining bytes and the merged spans."""
    spans: list[tuple[int, int]] = []
    for start, length in zip(starts, lengths):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], start + length)
        else:
            spans.append((start, start + length))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return (
        b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )


def _remove_spans_in_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        deduped_texts, spans = zip(
            *map(
                _remove_spans,
                *(
                    batch[column].to_pylist()
                    for column in ("text", "starts", "lengths")
                ),
            )
        )
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            pa.array(spans, _SPANS_TYPE),
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    crowd: int = MAX_RUNS_PER_ANCHOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate substrings of at least `min_length` bytes, returning (doc_id, n_bytes, removed, kept, text) per row.

    A byte is removed if it is covered by such a substring that also starts earlier, either in a document with a
    smaller id or at a lower offset in the same document. Occurrences may overlap, never span documents, and are
    matched against the original input. `removed` lists the merged spans as (start, end) UTF-8 byte offsets,
    `kept` holds the remaining bytes, and `text` is `kept` with U+FFFD replacing any split character. `crowd` is
    the hot-anchor threshold and only affects performance.

    Ids must be integers. Null text is treated as empty, and texts may be of any length. Rows with the same id and
    text count as one document and get the same result; other id ties are broken by a hash of the text. Rows with
    a null id are not deduplicated. Other columns are ignored, and empty input produces an empty result.
    """
    documents = _to_binary_documents(docs, id_column, text_column)
    repeats = stage_result(
        docs.sparkSession, lambda: _repeats_per_document(documents, min_length, crowd)
    )
    docs_with_repeats = documents.join(repeats, DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "CAST(length(text) AS long) AS n_bytes",
        "text",
        "coalesce(repeats.start, array()) AS starts",
        "coalesce(repeats.length, array()) AS lengths",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(docs_with_repeats, _remove_spans_in_batches, schema).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )
