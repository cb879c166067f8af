"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights depend on the context count. They are fitted by expectation-maximisation on a held-out fold
of the training documents, whose counts are excluded from the estimates; scoring uses the counts from all folds.

The counts grow with the corpus and are never broadcast or pruned: `BlockAggregation` gives each block of texts
the counts for only the n-grams it contains. Words and n-grams are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from jobtrail.llm.batches import Batches, map_batches, map_groups
from jobtrail.llm.census import (
    OWNED,
    BlockAggregation,
    iter_rows,
    dense_key_indices,
    measure,
    pack_blocks,
    sort_and_group_keys,
    deserialize_table,
)
from jobtrail.llm.columns import or_empty
from jobtrail.llm.ngrams import (
    OCTAVES,
    Tokens,
    estimate_probabilities,
    uniform_weights,
    fit_mixture_weights,
)
from jobtrail.llm.staging import stage

# Document kinds: scored only, used for counts, and used for counts but held out while fitting the weights.
SCORED, RETAINED, DELETED = range(3)
_COUNT_REDUCERS = {"count": np.add, "deleted": np.add}

MAX_ORDER = 4
BYTES_PER_TOKEN = 6

# Held-out events are binned by probability on a logarithmic grid, with at most 2 ** 24 cells per bucket.
GRID_BITS = 24


def _emit_ngram_counts(
    texts: pa.Table, kind: int, order: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    keys = Tokens(texts["text"]).ngrams(order)
    return keys, {
        "count": np.full(len(keys), int(kind != SCORED)),
        "deleted": np.full(len(keys), int(kind == DELETED)),
    }


def _aggregate_ngram_counts(blocks_df: DataFrame, order: int) -> DataFrame:
    """Return corpus counts for each block's n-grams. Only held-out blocks also get the held-out fold's counts."""
    emit_counts = partial(_emit_ngram_counts, order=order)
    aggregation = BlockAggregation(
        emit_counts,
        _COUNT_REDUCERS,
        BYTES_PER_TOKEN,
        only_for={"deleted": DELETED},
        with_owners=order == 1,
    )
    return aggregation.totals(blocks_df, f"order{order}")


def _token_counts(
    row: dict, tokens: Tokens, order: int, only_retained: bool = False
) -> list[np.ndarray]:
    """For each order, return the count of the n-gram ending at each token, over all folds or only retained ones."""
    counts = []
    for n in range(1, order + 1):
        totals = deserialize_table(row[f"order{n}"])
        ngram_counts = measure(totals, "count") - (
            measure(totals, "deleted") if only_retained else 0
        )
        counts.append(
            ngram_counts[dense_key_indices(*sort_and_group_keys(tokens.ngrams(n)))]
        )
    return counts


def _block_vocabularies(batches: Batches) -> Batches:
    """Yield the number of distinct words each block owns and their total counts.

    Any word that occurs in the held-out fold is owned by a block in that fold.
    """
    for row in iter_rows(batches):
        totals = deserialize_table(row["order1"])
        owned_mask = measure(totals, OWNED)
        count = owned_mask @ measure(totals, "count")
        held_out_count = (
            owned_mask @ measure(totals, "deleted")
            if row["kind"].as_py() == DELETED
            else 0
        )
        yield pa.record_batch(
            {
                "words": [owned_mask.sum()],
                "count": [count],
                "retained": [count - held_out_count],
            }
        )


def _held_out_events(
    batches: Batches, order: int, total: int, vocabulary: int
) -> Batches:
    bits_per_order = min(8, GRID_BITS // order)
    for row in iter_rows(batches):
        tokens = Tokens(deserialize_table(row["texts"])["text"])
        buckets, probabilities = estimate_probabilities(
            tokens,
            _token_counts(row, tokens, order, only_retained=True),
            total,
            vocabulary,
        )
        grid_coords = -np.log2(np.clip(probabilities[1:], 2.0 ** (1 - OCTAVES), 1)) * (
            2**bits_per_order / OCTAVES
        )
        cells = reduce(
            lambda acc, coord: acc << bits_per_order | coord,
            grid_coords.astype(np.int64),
            buckets,
        )
        sort_indices, group_starts = sort_and_group_keys(cells)
        sums = {
            f"p{k}": np.add.reduceat(values[sort_indices], group_starts)
            for k, values in enumerate(probabilities)
        }
        first_indices = sort_indices[group_starts]
        event_counts = np.diff(group_starts, append=len(cells))
        yield pa.record_batch(
            {
                "bucket": buckets[first_indices],
                "cell": cells[first_indices],
                "events": event_counts,
                **sums,
            }
        )


def _fit_bucket_weights(cells: pa.Table, order: int) -> pa.Table:
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    event_counts = cells["events"].to_numpy()
    means = np.array(
        [cells[f"p{k}"].to_numpy() / event_counts for k in range(order + 1)]
    )
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [
                fit_mixture_weights(uniform_weights(bucket, order), means, event_counts)
            ],
        }
    )


def _learn_weights(
    held_out: DataFrame, order: int, total: int, vocabulary: int
) -> np.ndarray:
    """Fit one row of interpolation weights per bucket. Buckets with no held-out tokens keep uniform weights."""
    prob_columns = [f"p{k}" for k in range(order + 1)]
    schema = "bucket long, cell long, events long, " + ", ".join(
        f"{name} double" for name in prob_columns
    )
    events_df = map_batches(
        held_out,
        partial(_held_out_events, order=order, total=total, vocabulary=vocabulary),
        schema,
    )
    cells_df = events_df.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ("events", *prob_columns))
    )
    weights_df = map_groups(
        cells_df,
        "bucket",
        partial(_fit_bucket_weights, order=order),
        "bucket long, weights array<double>",
    )
    weights = np.array(
        [uniform_weights(bucket, order) for bucket in range((order + 1) * OCTAVES)]
    )
    for bucket, bucket_weights in weights_df.collect():
        weights[bucket] = bucket_weights
    return weights


def _scores(
    batches: Batches, weights: np.ndarray, total: int, vocabulary: int
) -> Batches:
    for row in iter_rows(batches):
        texts = deserialize_table(row["texts"])
        tokens = Tokens(texts["text"])
        counts = _token_counts(row, tokens, weights.shape[1] - 1)
        buckets, probabilities = estimate_probabilities(
            tokens, counts, total, vocabulary
        )
        interpolated_probs = sum(
            weight[buckets] * probability
            for weight, probability in zip(weights.T, probabilities)
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"].combine_chunks(),
                "held_out": np.full(len(texts), row["kind"].as_py() == SCORED),
                "n_tokens": np.diff(tokens.offsets),
                "n_known": tokens.per_text((counts[0] > 0).astype(np.int64)),
                "unigram_score": tokens.per_text(
                    np.log10((counts[0] + 0.5) / (total + 0.5 * (vocabulary + 1)))
                ),
                "score": tokens.per_text(np.log10(interpolated_probs)),
            }
        )


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted n-gram model, including its input documents and their n-gram counts.

    `weights[bucket]` holds the weight of the uniform distribution, followed by those of orders 1, 2 and so on.
    """

    counted_blocks: DataFrame
    train_tokens: int
    vocabulary: int
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Return (doc_id, held_out, n_tokens, n_known, unigram_score, score, perplexity) for each row passed to `fit`.

        `score` is the text's log10 probability. `unigram_score` is a baseline from a unigram model with add-0.5
        smoothing. `n_known` counts the tokens seen in training, and `held_out` flags rows excluded from training.
        """
        score_batches = partial(
            _scores,
            weights=self.weights,
            total=self.train_tokens,
            vocabulary=self.vocabulary,
        )
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double"
        scored_df = map_batches(self.counted_blocks, score_batches, schema)
        return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def fit(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    folds: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> InterpolatedModel:
    """Fit an interpolated n-gram model on the rows where `train_filter` is true.

    Training rows are hashed by integer id into `folds` folds, one of which is held out to fit the weights.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null or empty text
    has only that token. Duplicate rows are counted each time, and null ids are treated like any other id. Texts
    are never truncated. With no training data, every token is treated as unknown and has probability 1.
    Other columns are ignored, and empty input produces no scores.
    """
    if not 1 <= order <= MAX_ORDER or folds < 2:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, and folds at least 2")
    doc_id = col(id_column).cast("long")
    fold_kind = when(pmod(xxhash64(doc_id), lit(folds)) == 0, DELETED).otherwise(
        RETAINED
    )
    kind = when(train_filter, fold_kind).otherwise(SCORED)
    blocks_df = pack_blocks(
        docs.select(
            doc_id.alias("doc_id"),
            or_empty(text_column).alias("text"),
            kind.alias("kind"),
        )
    )
    counts_by_order = [
        _aggregate_ngram_counts(blocks_df, n) for n in range(1, order + 1)
    ]

    train_unigrams_df = counts_by_order[0].filter(col("kind") != SCORED)
    block_stats_df = map_batches(
        train_unigrams_df, _block_vocabularies, "words long, count long, retained long"
    )
    corpus_stats_df = block_stats_df.select(
        F.sum("words"), F.sum("count"), F.sum("retained")
    )
    vocab_size, total_tokens, retained_tokens = (
        size or 0 for size in stage(corpus_stats_df).first()
    )

    # Blocks are expensive to process for their size, so repartition the held-out ones explicitly to stop AQE
    # from coalescing them into a few tasks.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_held_out_fold = col("kind") == DELETED
    counted_df = blocks_df
    held_out_df = blocks_df.filter(in_held_out_fold).repartition(
        num_partitions, "block"
    )
    for ngram_counts_df in counts_by_order:
        counted_df = counted_df.join(ngram_counts_df.drop("kind"), "block")
        held_out_df = held_out_df.join(
            ngram_counts_df.filter(in_held_out_fold).drop("kind"), "block"
        )
    return InterpolatedModel(
        counted_df,
        total_tokens,
        vocab_size,
        _learn_weights(held_out_df, order, retained_tokens, vocab_size),
    )
