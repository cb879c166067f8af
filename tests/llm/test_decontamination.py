"""Test automaton-based contamination detection against a brute-force n-gram search."""

import re
from collections import Counter

import pytest

from jobtrail.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
)
from tests.support import frame, rows

QUESTION = generate_text("question", 30)
SHORT_ITEMS = [
    (3, "Two, WORDS"),
    (3, "Two, WORDS"),
    (4, "la la"),
    (5, None),
    (6, "?"),
    (None, "école"),
]
ITEMS = [(2, QUESTION), (10, f"{generate_text(0, 5)} {QUESTION}"), *SHORT_ITEMS]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(text):
    tokens = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in ((key, split(item_text)) for key, item_text in ITEMS):
        size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
            if size
        }
        for start in (
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
        0 < len(hit_positions) >= len(tokens) / 20,
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500])
def test_matches_brute_force_search(spark, automaton_bytes):
    question_words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la la la lala la",
        "network words",
        " ".join(question_words[:12]),
        "_\n".join(question_words[3:16]),
        f"two words {generate_text(1, 38)}",
        f"two words {generate_text(1, 39)}",
        f"{generate_text('long', 50_000)} {QUESTION}",
    ]
    records = [*enumerate(texts), (5, texts[5]), (None, QUESTION)]
    benchmark = Benchmark(
        frame(spark, ITEMS, "item_id long, text string"),
        automaton_bytes=automaton_bytes,
    )
    result = find_contamination(make_documents_df(spark, records), benchmark)
    actual = rows(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert Counter(actual) == Counter(
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in records
    )


def test_spans_are_offsets_into_original_text(spark):
    items = frame(
        spark,
        [("q1", "what is it", "a blue whale")],
        "name string, question string, answer string",
    )
    benchmark = Benchmark(items, "name", ["question", "answer"])
    text = "😀 Über... WHAT   is\nit? Surely (a Blue-Whale)."
    docs = make_documents_df(spark, [(1, text), (2, "a whale"), (3, None)])
    spans = find_contamination(docs, benchmark).filter("contaminated").first().spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT   is\nit",
        "a Blue-Whale",
    ]
    assert rows(drop_contaminated(docs, benchmark)) == rows(docs.filter("doc_id > 1"))


def test_empty_tables(spark):
    items = frame(spark, ITEMS, "item_id long, text string")
    unmatched = find_contamination(
        make_documents_df(spark, [(1, "la la")]), Benchmark(items.limit(0))
    )
    assert rows(unmatched, "n_words", "n_hit") == [(2, 0)]
    assert (
        find_contamination(make_documents_df(spark, []), Benchmark(items)).count() == 0
    )
