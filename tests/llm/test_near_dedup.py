"""Test SimHash groups and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobtrail.llm import near_dedup
from jobtrail.llm.bit_trie import BitTrie, find_near_pairs
from jobtrail.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    compute_majority_bits,
    generate_text,
    words,
)
from tests.support import frame, rows


def compute_simhash(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    return compute_majority_bits(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )


def generate_clustered_fingerprints(seed, n_centres, size):
    """Generate fingerprints clustered around random centres plus the all-zeros and all-ones values."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centres))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(size)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_finds_each_near_pair_once(distance):
    fingerprints = sorted(
        {value >> 1 for value in generate_clustered_fingerprints(distance, 8, 500)}
    )
    trie = BitTrie(np.array(fingerprints, np.uint64))
    actual = [
        pair
        for x, y in find_near_pairs(trie, trie, 1, distance)
        for pair in zip(x.tolist(), y.tolist())
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_splitting_trie_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints("split", 60, 900)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = near_dedup.find_fingerprint_links(
        frame(spark, list(zip(signed_fingerprints)), "fingerprint long"),
        subtrie_size=40,
    )
    pairs = {frozenset((a % 2**64, b % 2**64)) for a, b in rows(edges)}
    actual = find_connected_components(
        fingerprints, lambda a, b: frozenset((a, b)) in pairs
    )
    assert actual == find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
        (999, 999),
        (900, 500),
    ]
    expected = [(node, -100) for node in sorted(chain)] + [
        (node, 500) for node in (*range(500, 800), 900)
    ]
    assert rows(connected_components(frame(spark, edges, "a long, b long"))) == expected


def test_groups_near_duplicates_and_keeps_lowest_id(spark):
    base_text = generate_text("base", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO  words",
        *(replace_random_words(base_text, seed) for seed in range(25)),
        base_text,
        base_text,
        generate_text("long", 40_000),
    ]
    records = list(enumerate(texts))
    fingerprints = [compute_simhash(text) for text in texts]
    roots = find_connected_components(
        list(range(len(texts))),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert len(set(roots.values())) < 20
    docs = make_documents_df(spark, [*records, records[4], (None, base_text)])

    groups = rows(near_dedup.find_near_duplicate_groups(docs))
    expected = [(None, fingerprints[-2], roots[len(texts) - 2])] + [
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id, _ in records
    ]
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ] == expected
    assert rows(near_dedup.drop_near_duplicates(docs)) == rows(
        docs.filter(docs.doc_id.isin(*roots.values())).distinct()
    )


def test_empty_table(spark):
    assert (
        near_dedup.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    )
