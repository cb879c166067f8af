"""Text quality rules, defined as thresholds and compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobtrail.functions.binding import let
from jobtrail.llm.columns import WORD, or_empty, extract_words

REPEAT_WINDOW = 5

# Each n-gram is packed into one long for sorting: half of its hash, then its start position in this many low bits.
_START_BITS = 32

# The most common function words in English, German, Spanish and French, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with be as by this at are from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y a los se del las un por con no una su para es al lo
    de la le et les des en un du une que est pour qui dans par pas au sur avec
""".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive `low` and `high` bounds on a count or ratio, applied to texts with at least `from_words` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(f"unknown measure {self.measure!r}")


THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("mean_word_length", low=2.5, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("capital_ratio", high=0.4, from_words=20),
    Threshold("stop_word_ratio", low=0.02, from_words=50),
    Threshold("repeat_word_ratio", high=0.2),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", high=0.3, from_words=50),
)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams that begin at the sorted positions `starts`."""
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` whose `key` occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared exactly."""
    num_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed_ngrams = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, _START_BITS) + start
        )
        candidates = _find_duplicates(
            packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
        )
        repeated = _find_duplicates(
            transform(candidates, unpack_ngram), lambda ngram: ngram.words
        )
        exact_count = let(sort_array(repeated.start), _count_covered_words)
        return when(size(array_distinct(hashes)) == num_ngrams, 0).otherwise(
            exact_count
        )

    hashes = transform(
        sequence(lit(0), num_ngrams - 1), lambda start: xxhash64(*get_ngram(start))
    )
    return when(num_ngrams < 2, 0).otherwise(let(hashes, count_from_hashes))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(pattern: str) -> Column:
        return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars("[A-Z]"),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*sorted(set(stop_words))))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": regexp_count(text, lit(r"(?md)(?:\.\.\.|…)[ \t\r]*$")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    measures = {name: counts[name] for name in COUNTS}
    for name, (numerator, denominator) in RATIOS.items():
        measures[name] = coalesce(
            try_divide(counts[numerator], counts[denominator]), lit(0.0)
        )
    violations = [
        when(
            (counts.n_words >= rule.from_words)
            & ~measures[rule.measure].between(rule.low, rule.high),
            rule.measure,
        )
        for rule in thresholds
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return struct(
        *(measure.alias(name) for name, measure in measures.items()),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def quality_assessment(
    text: Column | str,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's `COUNTS` and `RATIOS`, its failing measures as `failed_rules`, and a `kept` flag.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted only if they contain a word.
    Null text is treated as empty, and a ratio with a zero denominator is 0. Runs in O(n log n) in the text length.
    """
    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(extract_words(text).alias("words"), lines.alias("lines"))
    counts = let(
        parts,
        lambda bound_parts: _compute_text_counts(
            text, bound_parts.words, bound_parts.lines, stop_words
        ),
    )
    return let(
        counts, lambda bound_counts: _evaluate_thresholds(bound_counts, thresholds)
    )


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and the `quality_assessment` fields for every row, including duplicate rows and null ids.

    Requires no shuffle. Other columns are ignored, and empty input produces an empty result.
    """
    assessment = quality_assessment(text_column, thresholds, stop_words)
    return docs.select(col(id_column).alias("doc_id"), inline(array(assessment)))


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that meet every threshold, unchanged. Each row is evaluated independently."""
    return docs.filter(quality_assessment(text_column, thresholds, stop_words).kept)
