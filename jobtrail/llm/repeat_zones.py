"""Partition a corpus into zones of bounded size, so that identical byte windows always share a zone.

A window's anchor is its minimizer: the minimum hash over all substrings a third of its length. Identical windows
have the same anchor, and adjacent windows usually do. Each window is routed by the frequency of its anchor:

- A unique anchor rules out a repeat, so its windows are dropped.
- A low-frequency anchor routes its windows to the zone of one of its documents. Adjacent windows in the same
  zone are merged into one segment, so a duplicated passage stays intact.
- A hot anchor's windows are split off as short segments. The first two of each set of identical segments are
  kept, and the rest become mirrors (references to the second). The kept segments are partitioned again with whole
  windows as anchors. An anchor that is still hot is a single string, represented by its first two occurrences.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    dense_rank,
    length,
    lit,
    sha2,
    unhex,
    xxhash64,
)

from jobtrail.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    find_run_starts,
)
from jobtrail.llm.census import (
    BlockAggregation,
    iter_rows,
    dense_key_indices,
    measure,
    pack_blocks,
    sort_and_group_keys,
    deserialize_table,
)
from jobtrail.llm.columns import DOCUMENT_KEY
from jobtrail.llm.hashing import minimizers, mix_bits
from jobtrail.llm.staging import stage, stage_result
from jobtrail.skew.keyed import first_per_key, union_all

# Each document provides one zone id per chunk of this many bytes.
ZONE_BYTES = 1 << 15
PORTION_BYTES = 1 << 20

# Source location of a text. If it is within a segment that has mirrors, `model` is that segment's id and `model_start` its offset.
ORIGIN_SCHEMA = "doc_id long, text_hash long, model binary, model_start long"
ORIGIN_COLUMNS = [*DOCUMENT_KEY, "model", "model_start"]


class _AnchorRuns:
    """Runs of consecutive windows in a block that share an anchor, capped at what one anchor occurrence can cover."""

    def __init__(self, texts: pa.Table, window: int, anchor: int):
        self.data, offsets = flatten_bytes(texts["text"])
        min_hashes, min_at_start = minimizers(self.data, window, anchor)
        limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([find_run_starts(min_hashes), offsets, limits])
        )
        rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        max_run_length = window - anchor + 1
        run_counts = np.where(
            boundaries[:-1] < limits[rows], -(-np.diff(boundaries) // max_run_length), 0
        )
        self.rows = np.repeat(rows, run_counts)
        self.firsts = np.repeat(
            boundaries[:-1], run_counts
        ) + max_run_length * concat_ranges(np.zeros_like(run_counts), run_counts)
        self.ends = np.minimum(
            self.firsts + max_run_length, np.repeat(boundaries[1:], run_counts)
        )
        self.anchors = mix_bits(min_hashes[self.firsts])
        # A run that continues after its anchor leaves the window has another occurrence, and may contain a repeat.
        anchor_exits = np.flatnonzero(min_at_start)
        self.occurrences = (
            1
            + np.searchsorted(anchor_exits, self.ends - 1)
            - np.searchsorted(anchor_exits, self.firsts)
        )
        self.starts = (
            self.firsts + (texts["start"].to_numpy() - offsets[:-1])[self.rows]
        )


def _compute_anchor_stats(
    texts: pa.Table, kind: int, window: int, anchor: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    runs = _AnchorRuns(texts, window, anchor)
    zone_keys = (
        texts["text_hash"].to_numpy()[runs.rows] + runs.starts // ZONE_BYTES
    ).view(np.uint64)
    return runs.anchors, {
        "count": runs.occurrences,
        "zone": mix_bits(zone_keys).view(np.int64),
    }


def _extract_segments(
    batches: Batches, window: int, anchor: int, crowd: int
) -> Batches:
    for row in iter_rows(batches):
        texts = deserialize_table(row["texts"])
        totals = deserialize_table(row["totals"])
        runs = _AnchorRuns(texts, window, anchor)
        key_indices = dense_key_indices(*sort_and_group_keys(runs.anchors))
        counts = measure(totals, "count")[key_indices]
        candidates = np.flatnonzero(counts > 1)
        if not len(candidates):
            continue
        zones = measure(totals, "zone")[key_indices[candidates]]
        is_hot = counts[candidates] > crowd
        is_adjacent = (runs.firsts[candidates[1:]] == runs.ends[candidates[:-1]]) & (
            np.diff(runs.rows[candidates]) == 0
        )
        can_merge = is_adjacent & (zones[1:] == zones[:-1]) & ~is_hot[1:] & ~is_hot[:-1]
        is_first = np.append(True, ~can_merge)
        is_last = np.append(~can_merge, True)
        starts = runs.firsts[candidates[is_first]]
        lengths = runs.ends[candidates[is_last]] - starts + window - 1
        first_runs = candidates[is_first]
        zones = pa.array(zones[is_first], mask=is_hot[is_first])
        # Emit in chunks: segments overlap, so their total size can be 100 times the block size.
        for chunk in chunk_slices(lengths, PORTION_BYTES):
            text = unflatten_bytes(
                runs.data[concat_ranges(starts[chunk], lengths[chunk])],
                lengths_to_offsets(lengths[chunk]),
            )
            segments = texts.select(ORIGIN_COLUMNS).take(runs.rows[first_runs[chunk]])
            segments = segments.append_column(
                "start", pa.array(runs.starts[first_runs[chunk]])
            ).append_column("text", text)
            yield from segments.append_column("zone", zones[chunk]).to_batches()


def _candidate_segments(
    texts: DataFrame, window: int, anchor: int, crowd: int
) -> DataFrame:
    """Return the segments of `texts` with repeated anchors, along with their `zone` (null for hot anchors)."""
    blocks = pack_blocks(texts.withColumn("kind", lit(0)))
    compute_stats = partial(_compute_anchor_stats, window=window, anchor=anchor)
    totals = BlockAggregation(
        compute_stats, {"count": np.add, "zone": np.minimum}, (window - anchor + 2) / 2
    ).totals(blocks)
    extract_segments = partial(
        _extract_segments, window=window, anchor=anchor, crowd=crowd
    )
    blocks_with_totals = blocks.join(totals.drop("kind"), "block")
    return map_batches(
        blocks_with_totals,
        extract_segments,
        f"{ORIGIN_SCHEMA}, start long, text binary, zone long",
    )


def _keep_first_two_occurrences(segments: DataFrame) -> DataFrame:
    """Keep the first two occurrences of each distinct segment. Tasks drop later occurrences before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("text").orderBy(*DOCUMENT_KEY, "start"))
    return first_per_key(
        segments.withColumn("place", rank).filter("place <= 2"),
        ["text", "place"],
        "place",
    )


@dataclass(frozen=True)
class Zones:
    """A partitioned corpus. The segments in `pieces` hold every window that may repeat, except those in `mirrors`.

    `mirrors` has one DataFrame per pass. A mirror's `length` bytes duplicate the earlier segment `mirror_of`.
    """

    pieces: DataFrame
    mirrors: list[DataFrame]


def partition_into_zones(documents: DataFrame, window: int, crowd: int) -> Zones:
    """Partition (doc_id, text_hash, binary text) rows into zones with at most `crowd` runs per anchor."""
    texts = documents.selectExpr(
        *DOCUMENT_KEY,
        "CAST(NULL AS binary) AS model",
        "CAST(NULL AS long) AS model_start",
        "0L AS start",
        "text",
    )
    assigned_segments, mirrors = [], []
    for pass_index, anchor in enumerate(((window + 2) // 3, window)):
        segments = stage_result(
            texts.sparkSession,
            partial(_candidate_segments, texts, window, anchor, crowd),
        )
        assigned_segments.append(segments.filter("zone IS NOT NULL"))
        hot_segments = segments.filter("zone IS NULL").drop("zone")
        first_two = stage(_keep_first_two_occurrences(hot_segments))
        segment_id = concat(lit(bytes([pass_index])), unhex(sha2("text", 256)))
        copies = hot_segments.select(
            *ORIGIN_COLUMNS,
            "start",
            length("text").alias("length"),
            segment_id.alias("mirror_of"),
        )
        # The second occurrence is listed as its own mirror to preserve the link to any `model` segment containing it.
        mirrors.append(
            copies.join(
                first_two.filter("place = 1"), [*DOCUMENT_KEY, "start"], "left_anti"
            )
        )
        mirror_sources = first_two.filter("place = 2").withColumns(
            {"model": segment_id, "model_start": col("start")}
        )
        texts = first_two.filter("place = 1").unionByName(mirror_sources).drop("place")
    return Zones(
        union_all([*assigned_segments, texts.withColumn("zone", xxhash64("text"))]),
        mirrors,
    )
