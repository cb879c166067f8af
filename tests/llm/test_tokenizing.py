"""Test the prefix table encoder against naive BPE, and encoding and decoding against SentencePiece."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from jobtrail.llm import queries, tokenizing
from jobtrail.llm.prefix_table import PrefixTableEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import frame, rows, get_sample_folder


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return tokenizing.PieceModel()


def apply_bpe_merges(text, scores):
    pieces = list(text)
    while candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[best : best + 2] = [pieces[best] + pieces[best + 1]]
    return pieces


def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores():
    rng = random.Random(0)
    for _ in range(200):
        tokens = [
            "".join(rng.choices("ab", k=rng.randint(2, 5)))
            for _ in range(rng.randrange(25))
        ]
        scores = {token: rng.randrange(5) for token in tokens}
        encoder = PrefixTableEncoder(scores)
        for text in ("".join(rng.choices("aaabbbc", k=size)) for size in range(30)):
            assert encoder.encode(text) == apply_bpe_merges(text, scores)


def test_model_matches_sentencepiece_on_random_pieces_and_ids(library, model):
    rng = random.Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))] + [
        " ",
        "\n",
        "\U0010ffff",
    ] * 4000
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    texts += [f"a{' ' * size}b{'=' * size}" for size in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    token_ids = [
        *range(400),
        *[0, 1, 2, library.piece_to_id(tokenizing.SPACE_MARK)] * 20,
    ]
    sequences = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(5000)]
    assert model.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_document_encoding_and_decoding_match_sentencepiece(spark, library, model):
    sample = rows(
        queries.read_table(spark, get_sample_folder("sf0.001"), "documents"),
        "doc_id",
        "text",
    )
    edge_cases = [*EDGE_CASE_TEXTS, "a" * 200_000, generate_text("long", 50_000)]
    records = [*sample, sample[0], *((None, text) for text in edge_cases)]
    encoded_df = tokenizing.encode(
        make_documents_df(spark, records), model, and_decode=True
    )
    ids = [library.encode(text or "") for _, text in records]
    expected = [
        (doc_id, tuple(tokens), library.decode(tokens), len(tokens))
        for (doc_id, _), tokens in zip(records, ids)
    ]
    assert Counter(rows(encoded_df)) == Counter(expected)
    assert Counter(rows(tokenizing.decode(encoded_df, model))) == Counter(
        (doc_id, text or "") for doc_id, text in records
    )


def test_handles_invalid_ids_nulls_and_empty_input(spark, library, model):
    ids_df = frame(
        spark,
        [(1, None), (2, []), (3, [None, -1, 2**40])],
        "doc_id long, ids array<long>",
    )
    assert rows(tokenizing.decode(ids_df, model)) == [
        (1, ""),
        (2, ""),
        (3, library.decode([0, 0, 0])),
    ]
    assert rows(tokenizing.encode(make_documents_df(spark, [(1, None)]), model)) == [
        (1, (), 0)
    ]
    assert tokenizing.encode(make_documents_df(spark, []), model).count() == 0
