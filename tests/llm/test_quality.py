"""Test quality rules against pure-Python reference counts and labelled documents."""

import random
from collections import Counter

import pytest

from jobtrail.llm import quality, queries
from jobtrail.llm.quality import Threshold
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import get_physical_plan, rows, get_sample_folder


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    phrase = generate_text("phrase", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        f"{phrase} x {generate_text(1, 9)}\n{phrase}\ty",
        "same\nsame\n \n \nsame \n#1 <b> 50% a|b $ * &",
        f"{generate_text('long', 60_000)} {phrase} {phrase}",
    ]
    records = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    result = quality.assess_quality(make_documents_df(spark, records))
    assert Counter(rows(result, "doc_id", *quality.COUNTS)) == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in records
    )


def test_repetition_counts_are_exact_with_small_vocabulary_and_hash_collisions(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    # With this many distinct n-grams, about ten pairs collide on half of their hash.
    texts.append(" ".join([*map(str, range(300_000)), "0 1 2 3 4"]))
    result = quality.assess_quality(make_documents_df(spark, list(enumerate(texts))))
    assert rows(result, "doc_id", *quality.COUNTS) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_violation_is_reported_in_failed_rules(spark):
    clean_text = generate_text("clean", 80)
    lines = [generate_text(seed, 10) for seed in range(8)]
    cases = {
        "": clean_text,
        "n_words": "the short one",
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in clean_text.split()
        ),
        "symbol_ratio": clean_text.replace(" ", " ### ", 10),
        "capital_ratio": clean_text.upper(),
        "stop_word_ratio": " ".join(
            word for word in clean_text.split() if len(word) > 3
        ),
        "repeat_word_ratio": f"{clean_text} {clean_text}",
        "dup_line_ratio": "\n".join(f"{line}\nmenu\nhome\nhelp" for line in lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    result = quality.assess_quality(
        make_documents_df(spark, list(enumerate(cases.values())))
    )
    expected = [
        (doc_id, (rule,) if rule else (), not rule) for doc_id, rule in enumerate(cases)
    ]
    assert rows(result, "doc_id", "failed_rules", "kept") == expected


def test_filter_preserves_row_contents_and_thresholds_are_inclusive(spark):
    docs = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "a b c"), (3, "a b c d"), (4, None)]
    )
    filtered_docs = quality.filter_by_quality(docs, [Threshold("n_words", 2, 3)])
    assert rows(filtered_docs) == rows(docs.filter("doc_id < 3"))
    assert quality.filter_by_quality(docs, []).count() == 5
    assert quality.assess_quality(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        Threshold("beauty")


def test_predictions_match_labels_without_shuffle_or_python_udfs(spark):
    folder = get_sample_folder("sf0.01")
    report = queries.quality_report(spark, folder)
    assert not any(
        node in get_physical_plan(report) for node in ("Exchange", "Python", "Arrow")
    )
    labelled = report.filter("n_words >= 10").join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(labelled, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
