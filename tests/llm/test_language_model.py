"""Test interpolated n-gram scores against a dictionary-based reference model."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from jobtrail.llm import language_model
from jobtrail.llm.census import measure, deserialize_table
from jobtrail.llm.ngrams import OCTAVES, fit_mixture_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, make_documents_df, words
from tests.support import get_physical_plan, rows


def generate_markov_text(seed, size):
    """Generate text in which most words are determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(size):
        word_ids.append(
            (3 * word_ids[-1] + word_ids[-2]) % 23
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def events(text):
    """Return each token with its contexts of zero, one and two preceding tokens."""
    tokens = ["< s >", "< s >", *words(ascii_lower(text)), "< end >"]
    return [
        (tokens[i], [tuple(tokens[i - size : i]) for size in range(3)])
        for i in range(2, len(tokens))
    ]


class ReferenceNgramModel:
    def __init__(self, texts):
        ngrams = [
            (context, token)
            for text in texts
            for token, contexts in events(text)
            for context in contexts
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(context for context, _ in ngrams)
        self.vocabulary = {token for _, token in ngrams}

    def probability(self, token, contexts, weights):
        seen_contexts = [context for context in contexts if self.contexts[context]]
        estimates = [
            self.ngrams[context, token] / self.contexts[context]
            for context in seen_contexts
        ]
        bucket = (
            len(seen_contexts) * OCTAVES + self.contexts[seen_contexts[-1]].bit_length()
        )
        return sum(
            weight * p
            for weight, p in zip(
                weights[bucket], [1 / (len(self.vocabulary) + 1), *estimates]
            )
        )


def test_scores_match_reference_model_and_beat_unigram_baseline(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 80) for seed in range(200)),
        generate_markov_text("long", 30_000),
    ]
    records = [*enumerate(texts), (20, texts[20]), (None, "w1 never seen")]
    model = language_model.fit(
        make_documents_df(spark, records), col("doc_id") % 5 != 1
    )
    reference = ReferenceNgramModel(
        text for doc_id, text in records if doc_id is not None and doc_id % 5 != 1
    )
    total_tokens = reference.contexts[()]
    vocab_size = len(reference.vocabulary)
    assert (model.train_tokens, model.vocabulary) == (total_tokens, vocab_size)

    scores = model.scores().collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in records
    )
    for row in scores:
        token_events = events(dict(records)[row.doc_id])
        counts = [reference.ngrams[(), token] for token, _ in token_events]
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 1)
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert row.unigram_score == pytest.approx(
            sum(
                log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
                for c in counts
            )
        )
        assert row.score == pytest.approx(
            sum(
                log10(reference.probability(*event, model.weights))
                for event in token_events
            )
        )

    held_out_scores = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_scores) > 0.6 * sum(
        row.unigram_score for row in held_out_scores
    )
    assert model.weights[:, 3].max() > 0.7
    for _, contexts in events("w0 w1 w3 w39 stranger"):
        probabilities = (
            reference.probability(token, contexts, model.weights)
            for token in (*reference.vocabulary, "stranger")
        )
        assert sum(probabilities) == pytest.approx(1)


def test_only_deleted_fold_receives_counts_for_weight_fitting(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda held_out, *_: plans.append(get_physical_plan(held_out)),
    )
    model = language_model.fit(
        make_documents_df(
            spark, [(doc_id, generate_markov_text(doc_id, 20)) for doc_id in range(60)]
        ),
        lit(True),
        2,
    )
    assert plans[0].count(f"EqualTo(kind,{language_model.DELETED})") == 3
    blocks = model.counted_blocks.toArrow()
    has_deleted_counts = [
        len(measure(deserialize_table(totals), "deleted")) > 0
        for totals in blocks["order2"]
    ]
    assert has_deleted_counts == [
        kind == language_model.DELETED for kind in blocks["kind"].to_pylist()
    ]
    assert any(has_deleted_counts) and not all(has_deleted_counts)


def test_vocabulary_is_deduplicated_across_blocks_and_folds(spark, monkeypatch):
    captured_sizes = []
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda _, order, *args: captured_sizes.extend(args),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *(f"all w{index % 7} own{index} all" for index in range(80)),
    ]
    records = [*enumerate(texts), *enumerate(texts[:30]), (None, "no id")]
    docs = make_documents_df(spark, records).repartition(5)
    is_training = col("doc_id") % 5 != 1
    model = language_model.fit(docs, is_training, order=1, folds=3)
    training_docs = docs.filter(is_training)
    training_sets = training_docs, training_docs.filter(
        "pmod(xxhash64(doc_id), 3) != 0"
    )
    full_reference, retained_reference = (
        ReferenceNgramModel(text for (text,) in rows(df, "text"))
        for df in training_sets
    )
    assert (model.train_tokens, model.vocabulary) == (
        full_reference.contexts[()],
        len(full_reference.vocabulary),
    )
    assert captured_sizes == [
        retained_reference.contexts[()],
        len(full_reference.vocabulary),
    ]


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    )
    weights = fit_mixture_weights(
        np.full(3, 1 / 3), components, 10**6 * np.array([0.2, 0.5, 0.3]) @ components
    )
    assert weights == pytest.approx([0.2, 0.5, 0.3], abs=1e-4)


def test_empty_training_set(spark):
    untrained_model = language_model.fit(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(False), order=2
    )
    assert rows(untrained_model.scores(), "doc_id", "n_tokens", "n_known", "score") == [
        (1, 3, 0, 0),
        (2, 1, 0, 0),
    ]
    assert (
        language_model.fit(make_documents_df(spark, []), lit(True), order=1)
        .scores()
        .count()
        == 0
    )
