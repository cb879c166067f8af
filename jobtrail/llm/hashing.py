"""Vectorised 64-bit hashes of sliding byte windows."""

import numpy as np

# The standard Fibonacci hashing multiplier: the odd integer nearest to 2 ** 64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
CHUNK_SIZE = 1 << 14


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective xorshift-multiply mix to each uint64."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= MULTIPLIER
    return mixed


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length`-byte window, starting from 8 bytes (1 for shorter windows) and doubling the width."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        step = min(width, length - width)
        combined = mix_bits(hashes[:-step])
        combined += hashes[step:]
        hashes, width = combined, width + step
    return mix_bits(hashes)


def minimizers(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum byte n-gram hash in every `window` consecutive bytes, and whether the first n-gram has it.

    Identical windows have the same minimizer, and adjacent windows usually do. When `ngram_size` equals `window`,
    the minimizer is simply a hash of the window.
    """
    min_hashes = np.empty(max(len(data) - window + 1, 0), np.uint64)
    min_at_start = np.empty(len(min_hashes), bool)
    for start in range(0, len(min_hashes), CHUNK_SIZE):
        minima = hashes = _hash_windows(
            data[start : start + CHUNK_SIZE + window - 1], ngram_size
        )
        width = ngram_size
        while width < window:
            step = min(width - ngram_size + 1, window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        (
            min_hashes[start : start + CHUNK_SIZE],
            min_at_start[start : start + CHUNK_SIZE],
        ) = (minima, minima == hashes[: len(minima)])
    return min_hashes, min_at_start
