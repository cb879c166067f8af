"""Benchmark decontamination with an Aho-Corasick automaton over normalised test items.

Texts are normalised to ASCII-lowercased words separated by single spaces. Every word window (n-gram) of every
item is a pattern in one automaton, so a document is scanned once regardless of the number of items. Matches are
mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from jobtrail.functions.binding import let
from jobtrail.llm.batches import Batches, map_batches, split_batches
from jobtrail.llm.columns import (
    PassthroughColumns,
    ascii_lower,
    or_empty,
    extract_words,
)
from jobtrail.llm.staging import stage

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD)
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

SPANS_SCHEMA = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


@dataclass(frozen=True)
class Benchmark:
    """Test items with one or more text columns, such as a question and its answer.

    A window is `window_words` consecutive words of one text, or the whole text if it is shorter. Each automaton
    holds about `automaton_bytes` of windows and uses roughly 50 times that in memory. A larger benchmark is
    sharded across several automata, each requiring its own scan, with identical results.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_columns: Sequence[str] = ("text",)
    window_words: int = 13
    automaton_bytes: int = 8 << 20

    def windows(self) -> DataFrame:
        """Return the distinct (item_id, window) pairs, both as strings."""

        def build_windows(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - (self.window_words - 1), lit(1))
            )
            return transform(
                starts,
                lambda start: concat_ws(" ", F.slice(words, start, self.window_words)),
            )

        item_id = col(self.id_column).cast("string").alias("item_id")
        texts_df = self.items.select(
            item_id, explode(array(*self.text_columns)).alias("text")
        )
        windows = explode(
            let(extract_words(ascii_lower(or_empty("text")), WORD), build_windows)
        )
        return (
            texts_df.select("item_id", windows.alias("window"))
            .filter("window <> ''")
            .distinct()
        )


class Matcher:
    """Finds benchmark windows in texts. Each worker builds the automaton once, on first use."""

    def __init__(self, windows: Iterable[tuple[str | None, str]]):
        self._items = defaultdict(list)
        for item_id, window in windows:
            self._items[window].append(item_id)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window in self._items:
            # Pad with spaces to anchor matches at word boundaries. Latin-1 maps each byte to one character.
            automaton.add_word(
                f" {window} ".encode().decode("latin-1"),
                (window, window.count(" ") + 1),
            )
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Return the word count, the matched word ranges and the ids of the matched items."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalised = b" ".join([b"", *words, b""]).decode("latin-1")
        matches = []
        matched_windows = set()
        position = 0
        end_word = 0
        for end, (window, length) in (
            self._automaton.iter(normalised) if self._items else ()
        ):
            end_word = end_word + normalised.count(" ", position, end)
            position = end
            matches.append((end_word - length, end_word))
            matched_windows.add(window)
        return (
            len(words),
            matches,
            {
                item
                for window in matched_windows
                for item in self._items[window]
                if item is not None
            },
        )


def _merge_match_spans(text: bytes, matches: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping or adjacent word ranges into spans with code-point offsets into the original text."""
    if not matches:
        return []
    word_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    spans = []
    for first, end in sorted(matches):
        if not spans or first > spans[-1]["end_word"]:
            spans.append(
                {
                    "first_word": first,
                    "end_word": first,
                    "start": word_offsets[first][0],
                }
            )
        if end > spans[-1]["end_word"]:
            spans[-1].update(end_word=end, end=word_offsets[end - 1][1])
    return spans


def _scan(batches: Batches, matcher: Broadcast, text_column: str) -> Batches:
    """Merge one automaton's results into the last three columns: n_words, spans and item_ids."""
    for batch in split_batches(batches, text_column):
        texts = batch[text_column].cast(pa.binary()).fill_null(b"").to_pylist()
        results = []
        for text, spans, item_ids in zip(
            texts, batch["spans"].to_pylist(), batch["item_ids"].to_pylist()
        ):
            n_words, matches, matched_ids = matcher.value.scan(text)
            matches += [(span["first_word"], span["end_word"]) for span in spans]
            results.append(
                (
                    n_words,
                    _merge_match_spans(text, matches),
                    sorted(matched_ids.union(item_ids)),
                )
            )
        result_columns = [
            pa.array(values, column.type)
            for values, column in zip(zip(*results), batch.columns[-3:])
        ]
        yield pa.record_batch(
            [*batch.columns[:-3], *result_columns], schema=batch.schema
        )


def _with_contamination(
    df: DataFrame, text_column: str, benchmark: Benchmark, min_percent: float
) -> DataFrame:
    windows_df = stage(benchmark.windows())
    total_bytes = (
        windows_df.select(
            F.sum(octet_length(concat_ws(" ", "item_id", "window")))
        ).first()[0]
        or 1
    )
    num_shards = ceil(total_bytes / benchmark.automaton_bytes)
    df = df.selectExpr(
        "*",
        "0L AS n_words",
        f"CAST(array() AS {SPANS_SCHEMA}) AS spans",
        "CAST(array() AS array<string>) AS item_ids",
    )
    for shard in range(num_shards):
        shard_df = windows_df.filter(
            pmod(xxhash64("item_id", "window"), lit(num_shards)) == shard
        )
        matcher = df.sparkSession.sparkContext.broadcast(Matcher(shard_df.collect()))
        scan = partial(_scan, matcher=matcher, text_column=text_column)
        df = map_batches(stage(df) if shard else df, scan, df.schema)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return df.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


def find_contamination(
    docs_df: DataFrame,
    benchmark: Benchmark,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, n_words, spans, item_ids, n_hit, contaminated) for every row, without shuffling documents.

    `n_hit` counts the words covered by any matching window. A document is contaminated if at least one word and at
    least `min_percent` percent of its words match. `spans` holds the runs of matched words, as word indices and as
    code-point offsets into the original text, both zero-based and end-exclusive. `item_ids` are sorted as strings.

    Null text is treated as empty in both tables. Rows are evaluated independently, including duplicates and null ids.
    Duplicate items count once, and an item with a null id can match but is not listed. Other columns are ignored.
    An empty benchmark matches nothing, and an empty `docs_df` produces an empty result.
    """
    texts_df = docs_df.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    return _with_contamination(texts_df, "text", benchmark, min_percent).drop("text")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: Benchmark,
    min_percent: float = 5,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    passthrough = PassthroughColumns(docs_df)
    scored_df = _with_contamination(
        passthrough.rows, passthrough.seat(text_column), benchmark, min_percent
    )
    return passthrough.restore(scored_df.filter("NOT contaminated"))
