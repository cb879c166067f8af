"""Hamming-distance similarity join between two binary tries of 64-bit fingerprints."""

from collections.abc import Iterable, Iterator

import numpy as np

from jobtrail.llm.batches import find_run_starts
from jobtrail.llm.fingerprints import BITS

# Maximum number of node pairs expanded at once. The rest stay on a stack, which bounds memory use.
MAX_FRONTIER_SIZE = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


class BitTrie:
    """A trie over distinct fingerprints, most significant bit first. Nodes at each depth are numbered in order."""

    def __init__(self, fingerprints: np.ndarray):
        self.values = np.sort(fingerprints.view(np.uint64))
        self._levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _starts(self, depth: int) -> np.ndarray:
        return find_run_starts(self.values >> np.uint64(BITS - depth))

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's value index (single-value nodes only) and children for bits 0 and 1, or -1 if absent."""
        if depth not in self._levels:
            starts = self._starts(depth)
            singletons = np.where(
                np.diff(starts, append=len(self.values)) == 1, starts, -1
            )
            children = np.full((2, len(starts)), -1)
            if depth < BITS:
                child_starts = self._starts(depth + 1)
                bits = (
                    self.values[child_starts] >> np.uint64(BITS - depth - 1)
                ) & np.uint64(1)
                children[bits, np.searchsorted(starts, child_starts, "right") - 1] = (
                    np.arange(len(child_starts))
                )
            self._levels[depth] = singletons, children
        return self._levels[depth]


def find_near_pairs(
    left: BitTrie, right: BitTrie, depth: int, max_distance: int
) -> Iterator[Pairs]:
    """Yield batches of all pairs within `max_distance` bits. Each trie's values must share their first `depth` bits.

    The tries are traversed in lockstep. Each node pair tracks the Hamming distance between its prefixes and
    is pruned once that exceeds `max_distance`. A self-join yields each pair once.
    """
    prefix_distance = (
        int(left.values[0] ^ right.values[0]) >> BITS - depth
    ).bit_count()
    stack = [
        (
            depth,
            np.zeros(1, int),
            np.zeros(1, int),
            np.full(1, prefix_distance, np.int8),
        )
    ]
    while stack:
        depth, a, b, distances = stack.pop()
        (left_singletons, left_children), (right_singletons, right_children) = (
            left.level(depth),
            right.level(depth),
        )
        # When both nodes hold a single value, compare the full fingerprints in one step.
        is_leaf_pair = (left_singletons[a] >= 0) & (right_singletons[b] >= 0)
        x = left.values[left_singletons[a[is_leaf_pair]]]
        y = right.values[right_singletons[b[is_leaf_pair]]]
        is_match = (np.bitwise_count(x ^ y) <= max_distance) & (x != y)
        if is_match.any():
            yield x[is_match], y[is_match]

        active_idx = np.flatnonzero(~is_leaf_pair)
        a = a[active_idx]
        b = b[active_idx]
        distances = distances[active_idx]
        children_a = left_children.take(a, axis=1)
        children_b = right_children.take(b, axis=1)
        branches = []
        for left_bit, right_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            is_candidate = (children_a[left_bit] >= 0) & (children_b[right_bit] >= 0)
            if left_bit != right_bit:
                is_candidate &= distances < max_distance
            if left is right and left_bit > right_bit:
                is_candidate &= a != b
            candidate_idx = np.flatnonzero(is_candidate)
            child_distances = distances[candidate_idx] + (left_bit ^ right_bit)
            branches.append(
                (
                    children_a[left_bit][candidate_idx],
                    children_b[right_bit][candidate_idx],
                    child_distances,
                )
            )
        frontier = [np.concatenate(part) for part in zip(*branches)]
        for start in range(0, len(frontier[0]), MAX_FRONTIER_SIZE):
            stack.append(
                (
                    depth + 1,
                    *(part[start : start + MAX_FRONTIER_SIZE] for part in frontier),
                )
            )


def build_spanning_forest(values: np.ndarray, pair_batches: Iterable[Pairs]) -> Pairs:
    """Reduce the pairs to (value, root) edges with the same connected components. `values` must be sorted."""
    roots = np.arange(len(values))
    for x, y in pair_batches:
        a = np.searchsorted(values, x)
        b = np.searchsorted(values, y)
        while (needs_merge := roots[a] != roots[b]).any():
            a = roots[a[needs_merge]]
            b = roots[b[needs_merge]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_root_idx = np.flatnonzero(roots != np.arange(len(values)))
    return values[non_root_idx], values[roots[non_root_idx]]
