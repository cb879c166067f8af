"""Test maximal repeat detection and substring deduplication against brute-force reference implementations."""

import os.path
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtrail.llm.batches import lengths_to_offsets
from jobtrail.llm.substring_dedup import remove_repeats, find_repeat_groups
from jobtrail.llm.suffix_array import build_suffix_buckets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import rows


def maximal_repeats(texts, min_length):
    """Return (length, positions) for each repeat that cannot be extended left or right at all its occurrences."""
    occurrences = defaultdict(list)
    for doc_id, (text, offset) in enumerate(
        zip(texts, lengths_to_offsets([len(text) for text in texts]))
    ):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                before = text[start - 1 : start] or doc_id
                after = text[end : end + 1] or doc_id
                occurrences[text[start:end]].append((offset + start, before, after))
    groups = ((len(repeat), *zip(*matches)) for repeat, matches in occurrences.items())
    return sorted(
        (size, list(starts))
        for size, starts, left, right in groups
        if len(set(left)) > 1 < len(set(right))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_interval_tree_finds_all_maximal_repeats(texts, min_length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = [
        (length, sorted(bucket.positions[low:high]))
        for bucket in build_suffix_buckets(data, offsets, min_length)
        for length, low, high in bucket.maximal_repeats(min_length)
    ]
    assert sorted(actual) == maximal_repeats(texts, min_length)


def compute_expected_dedup(texts, length):
    """Yield the retained bytes and the number of removed spans for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = True
            seen.add(data[start : start + length])
        yield np.frombuffer(data, np.uint8)[~removal_mask].tobytes(), int(
            (np.diff(removal_mask.astype(int), prepend=0) == 1).sum()
        )


def make_duplicate_heavy_corpus():
    """Build a corpus with exact and near duplicates, a frequently repeated passage and phrase, and periodic texts."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 11)
    texts = [base] * 10 + [replace_random_words(base, seed, 2) for seed in range(40)]
    texts += [
        f"{generate_text(seed, 20)} {passage if seed % 2 else phrase} {generate_text(-seed, 20)}"
        for seed in range(1, 90)
    ]
    texts += [
        "a" * 5000,
        "a" * 100,
        "xy" * 400,
        "é" * 70,
        "spam and eggs " * 300,
        "b" * 99,
        "b" * 99,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "crowd"), [(100, 32), (20, 2)])
def test_remove_repeats_matches_brute_force(spark, length, crowd):
    long_text = generate_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_duplicate_heavy_corpus(),
        long_text,
        f"x{long_text[5000:100_000]}",
    ]
    result_df = remove_repeats(
        make_documents_df(spark, list(enumerate(texts))), length, crowd
    )
    actual = rows(result_df.selectExpr("doc_id", "kept", "size(removed)"))
    assert actual == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(compute_expected_dedup(texts, length))
    ]


def test_repeat_groups_list_every_occurrence(spark):
    texts = [
        text.encode() for text in make_duplicate_heavy_corpus() if len(set(text)) > 10
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text.decode()) for doc_id, text in enumerate(texts)]
    )
    groups = defaultdict(set)
    for _, length, doc_id, start in rows(find_repeat_groups(docs_df, crowd=8)):
        groups[texts[doc_id][start : start + length]].add((doc_id, start))
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for repeat, occurrences in groups.items():
        assert len(repeat) >= 100 and len(occurrences) > 1
        assert occurrences == {
            (doc_id, text.find(repeat))
            for doc_id, text in enumerate(texts)
            if repeat in text
        }
        for doc_id, start in sorted(occurrences)[1:]:
            removal_masks[doc_id][start : start + len(repeat)] = True
    deduplicated = [
        np.frombuffer(text, np.uint8)[~mask].tobytes()
        for text, mask in zip(texts, removal_masks)
    ]
    assert deduplicated == [
        data for data, _ in compute_expected_dedup(map(bytes.decode, texts), 100)
    ]


def extend_match(texts, occurrences):
    """Extend a match in both directions while all occurrences agree, and return (length, occurrences)."""
    left_length = len(
        os.path.commonprefix(
            [texts[doc_id][:start][::-1] for doc_id, start in occurrences]
        )
    )
    right_length = len(
        os.path.commonprefix([texts[doc_id][start:] for doc_id, start in occurrences])
    )
    return left_length + right_length, frozenset(
        (doc_id, start - left_length) for doc_id, start in occurrences
    )


def compute_expected_repeat_groups(texts):
    """Find every repeated 100-byte window and extend it to a maximal repeat."""
    windows = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 99):
            windows[text[start : start + 100]].append((doc_id, start))
    return {
        extend_match(texts, occurrences)
        for occurrences in windows.values()
        if len(occurrences) > 1
    }


def collect_repeat_groups(spark, records):
    groups = defaultdict(list)
    for group_id, length, doc_id, start in rows(
        find_repeat_groups(make_documents_df(spark, records), crowd=8)
    ):
        groups[group_id, length].append((doc_id, start))
    return {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    }


def test_repeat_groups_cover_periodic_and_near_duplicate_texts(spark):
    texts = [text.encode() for text in make_duplicate_heavy_corpus()]
    groups = collect_repeat_groups(
        spark, list(enumerate(make_duplicate_heavy_corpus()))
    )
    assert not compute_expected_repeat_groups(texts) - groups
    for length, occurrences in groups:
        doc_id, start = min(occurrences)
        lookahead = re.compile(
            b"(?=%s)" % re.escape(texts[doc_id][start : start + length])
        )
        assert occurrences == {
            (i, match.start())
            for i, text in enumerate(texts)
            for match in lookahead.finditer(text)
        }
        assert extend_match(texts, occurrences) == (length, occurrences)


def test_repeat_groups_are_maximal_across_zones(spark):
    prefix = generate_text("front", 40)
    middle = generate_text("middle", 150)
    suffix = generate_text("back", 40)
    passage = f"{prefix} {middle} {suffix}"
    texts = [
        f"{generate_text(seed, 9)} {seed}{passage}{seed} {generate_text(-seed, 9)}"
        for seed in range(1, 30)
    ]
    texts = [
        text.encode()
        for text in (passage, *texts, f"<{middle}>", f"[{middle}]", "", "short")
    ]
    records = [(doc_id, text.decode()) for doc_id, text in enumerate(texts)]
    groups = collect_repeat_groups(
        spark, [*records, records[0], (None, passage), (99, None)]
    )
    assert groups == compute_expected_repeat_groups(texts)
    assert [
        len(occurrences) for length, occurrences in groups if length == len(texts[0])
    ] == [30]


def test_handles_duplicate_rows_null_ids_split_characters_and_empty_input(spark):
    shared = generate_text("shared", 30)
    records = [(1, f"{shared}é"), (1, f"{shared}é"), (2, f"{shared}è!"), (None, shared)]
    expected = [(None, shared), (1, f"{shared}é"), (1, f"{shared}é"), (2, "�!")]
    assert (
        rows(
            remove_repeats(make_documents_df(spark, records), crowd=2), "doc_id", "text"
        )
        == expected
    )
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
    assert find_repeat_groups(make_documents_df(spark, [])).count() == 0
