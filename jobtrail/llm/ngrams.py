"""Hash the tokens and n-grams of a block of texts to 64 bits and compute their maximum-likelihood estimates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from jobtrail.llm.batches import lengths_to_offsets
from jobtrail.llm.hashing import mix_bits

# Words are never empty and never contain a space, so these sentinel tokens are distinct from all words.
BEGIN = xxh3_64_intdigest(b"")
END = xxh3_64_intdigest(b" ")

# Number of buckets per n-gram order, an upper bound on the bit length of a context count.
OCTAVES = 64


class Tokens:
    """Token hashes for a block of texts in one flat array: each text's ASCII-lowercased words, then an end token."""

    def __init__(self, texts: pa.ChunkedArray):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
        encoded = word_lists.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]
        # Leading or trailing whitespace produces empty strings when split.
        is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
        word_offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        self.hashes = np.insert(word_hashes[is_nonempty], word_offsets[1:], END)
        self.offsets = word_offsets + np.arange(len(word_offsets))

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Texts are left-padded with `BEGIN`."""
        keys = lagged_hashes = self.hashes
        for _ in range(order - 1):
            lagged_hashes = self.before(lagged_hashes, BEGIN)
            keys = mix_bits(keys) + lagged_hashes
        return keys

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def estimate_probabilities(
    tokens: Tokens, counts: Sequence[np.ndarray], total: int, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and a probability matrix with one row per order (uniform, unigram, bigram, ...).

    `counts[k]` is the count of the n-gram of order k + 1 ending at each token. Its context is the (n-1)-gram
    ending at the previous token, or the start of the text, which has the same count as the end token. The
    bucket encodes the highest order whose context was seen and the bit length of that context's count.
    """
    num_train_texts = counts[0][-1]
    context_counts = [
        np.full(len(tokens.hashes), total),
        *(tokens.before(lower_order, num_train_texts) for lower_order in counts[:-1]),
    ]
    probabilities = np.full((len(counts) + 1, len(tokens.hashes)), 1 / (vocabulary + 1))
    buckets = np.zeros(len(tokens.hashes), np.int64)
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.divide(count, np.maximum(context_count, 1), out=probabilities[order])
        np.copyto(
            buckets,
            order * OCTAVES + np.frexp(context_count)[1],
            where=context_count > 0,
        )
    return buckets, probabilities


def uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the estimates available in a bucket, and zero for orders with an unseen context."""
    is_available = np.arange(order + 1) <= bucket // OCTAVES
    return is_available / is_available.sum()


def fit_mixture_weights(
    initial_weights: np.ndarray, probabilities: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights that maximise held-out likelihood, using expectation-maximisation from `initial_weights`.

    `probabilities` has one row per estimate and one column per event type. A pseudocount of one is distributed
    according to `initial_weights`, so that no available estimate ends up with zero weight.
    """
    weights = initial_weights
    for _ in range(1000):
        expected_counts = (
            weights * (probabilities @ (counts / (weights @ probabilities)))
            + initial_weights
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    return weights
