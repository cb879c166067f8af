"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

The array lists suffixes in sorted order, each with its preceding byte and the length of its longest common prefix
(LCP) with the previous suffix. A range of suffixes with a common prefix is a node of the LCP interval tree, which
is traversed bottom-up in one stack-based scan. The prefix is a maximal repeat if it is left-diverse, meaning that
the preceding bytes are not all the same.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from jobtrail.llm.batches import concat_ranges, find_run_starts
from jobtrail.llm.hashing import minimizers

# Sentinel for the start of a text or for differing preceding bytes. Either way, a repeat cannot be extended left.
DIVERSE = 256
_LEFT_BITS = np.uint64(9)
_SIEVE_BITS = 20


@dataclass(frozen=True)
class SuffixBucket:
    """A range of the enhanced suffix array whose suffixes begin with the same window."""

    positions: Sequence[int]
    shared: Sequence[int]
    left: Sequence[int]

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, low, high) for each repeat, innermost interval first. It occurs at `positions[low:high]`."""
        stack = [[0, 0, DIVERSE]]
        for high, lcp in enumerate([*self.shared, 0], 1):
            low, left_byte = high - 1, self.left[high - 1]
            while lcp < stack[-1][0]:
                length, low, interval_left_byte = stack.pop()
                left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
                if left_byte == DIVERSE and length >= min_length:
                    yield length, low, high
            if lcp > stack[-1][0]:
                stack.append([lcp, low, left_byte])
            elif left_byte != stack[-1][2]:
                stack[-1][2] = DIVERSE


def _common_prefix_length(a: bytes, b: bytes) -> int:
    start = 0
    chunk_size = 256
    end = min(len(a), len(b))
    while start < end:
        stop = min(start + chunk_size, end)
        if a[start:stop] != b[start:stop]:
            return (
                stop
                - (
                    (
                        int.from_bytes(a[start:stop]) ^ int.from_bytes(b[start:stop])
                    ).bit_length()
                    + 7
                )
                // 8
            )
        start, chunk_size = stop, chunk_size * 2
    return end


def _find_left_diverse_windows(
    window_hashes: np.ndarray, left_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of windows that also occur with a different preceding byte, grouped by window hash."""
    packed = np.sort(window_hashes << _LEFT_BITS | left_bytes)
    hashes = packed >> _LEFT_BITS
    preceding = packed & np.uint64(2 * DIVERSE - 1)
    diverse_hashes = hashes[1:][
        (hashes[1:] == hashes[:-1])
        & ((preceding[1:] != preceding[:-1]) | (preceding[1:] == DIVERSE))
    ]
    shift = np.uint64(64 - _SIEVE_BITS) - _LEFT_BITS
    prefilter = np.zeros(1 << _SIEVE_BITS, bool)
    prefilter[diverse_hashes >> shift] = True
    candidates = np.flatnonzero(prefilter[(window_hashes >> shift).view(np.int64)])
    diverse_indices = candidates[np.isin(window_hashes[candidates], diverse_hashes)]
    return diverse_indices[np.argsort(window_hashes[diverse_indices], kind="stable")]


def build_suffix_buckets(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[SuffixBucket]:
    """Yield enhanced suffix array buckets for the texts delimited by `offsets`. Suffixes never cross text boundaries.

    Suffixes are first bucketed by the hash of their first `min_length` bytes. Buckets with a single suffix, or
    whose suffixes all have the same preceding byte, contain no maximal repeat of at least that length and are
    skipped. The rest are sorted by their actual bytes, so hash collisions do not affect correctness.
    """
    window_counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    positions = concat_ranges(offsets[:-1], window_counts)
    window_hashes = minimizers(data, min_length, min_length)[0][positions] >> _LEFT_BITS
    left_bytes = np.where(
        positions == np.repeat(offsets[:-1], window_counts),
        np.uint64(DIVERSE),
        data[positions - 1],
    )
    diverse_indices = _find_left_diverse_windows(window_hashes, left_bytes)
    starts = positions[diverse_indices].tolist()
    suffix_left_bytes = left_bytes[diverse_indices].tolist()
    text = data.tobytes()
    ends = offsets[
        np.searchsorted(offsets, positions[diverse_indices], "right")
    ].tolist()
    for low, high in pairwise(
        [
            *find_run_starts(window_hashes[diverse_indices]).tolist(),
            len(diverse_indices),
        ]
    ):
        entries = sorted(
            (text[starts[index] : ends[index]], starts[index], suffix_left_bytes[index])
            for index in range(low, high)
        )
        suffixes, bucket_positions, bucket_left_bytes = zip(*entries)
        yield SuffixBucket(
            bucket_positions,
            list(map(_common_prefix_length, suffixes, suffixes[1:])),
            bucket_left_bytes,
        )
