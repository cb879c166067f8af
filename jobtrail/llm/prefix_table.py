"""Byte-pair encoding (BPE) using dynamic programming over prefixes instead of iterative merging.

Removing the last token of an encoding leaves the encoding of the remaining prefix, so a table of each prefix's
last token represents the encodings of all prefixes. An Aho-Corasick automaton lists the tokens ending at each
position. Exactly one is compatible with the preceding token, meaning that encoding their concatenation yields
the same two tokens. The table is filled from left to right, then backtracked from right to left.
"""

from collections.abc import Mapping
from functools import cache, lru_cache
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 1 << 19


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = cache(self._merge_history)
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self._compatible)
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            # A token is unreachable if its own characters do not merge into a single token.
            if len(token) > 1 and self._history(token)[-1][0] == token:
                self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a token's characters."""
        symbols, history = list(token), []
        while True:
            merge_scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both merge histories in order and check that no merge across the token boundary takes priority."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, left_suffix, left_score), (right_prefix, _, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(left_suffix + right_prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, left_suffix, left_score = next(left_history)
            else:
                right_prefix, _, right_score = next(right_history)

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each non-empty prefix, or its last character if no longer token is compatible."""
        prefix_table = list(text)
        resolved_end = -1
        compatible = self.compatible
        for end, token in self._automaton.iter(text) if len(self._automaton) else ():
            if end != resolved_end and (
                (prev_end := end - len(token)) < 0
                or compatible(prefix_table[prev_end], token)
            ):
                prefix_table[end], resolved_end = token, end
        return prefix_table

    def encode(self, text: str) -> list[str]:
        """Encode a text into tokens in linear time. Unknown characters become single-character tokens."""
        prefix_table = self.last_tokens(text)
        tokens = []
        end = len(text)
        while end:
            tokens.append(prefix_table[end - 1])
            end -= len(tokens[-1])
        return tokens[::-1]
