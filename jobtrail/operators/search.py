"""Full-text search over log lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
)

from jobtrail.functions.binding import let
from jobtrail.functions.text import token_text, tokens
from jobtrail.operators.events import distinct_lines
from jobtrail.skew.keyed import STEP_KEY


def _group_positions_by_term(by_term: Column) -> Column:
    """Group (term, place) pairs, already sorted by term, into one (term, positions) pair per term."""

    def build_posting(group_starts: Column, index: Column) -> Column:
        start = group_starts[index]
        end = coalesce(get(group_starts, index + 1), array_size(by_term))
        positions = F.slice(by_term, start + 1, end - start)["place"]
        return struct(
            by_term[start]["term"].alias("term"), positions.alias("positions")
        )

    def mark_group_start(pair: Column, index: Column) -> Column:
        return when(~pair["term"].eqNullSafe(get(by_term, index - 1)["term"]), index)

    group_starts = array_compact(transform(by_term, mark_group_start))
    return let(
        group_starts,
        lambda starts: transform(starts, lambda _, index: build_posting(starts, index)),
    )


def build_postings(log_events: DataFrame) -> DataFrame:
    """Build inverted index postings: one row per term and distinct line, with the term's token positions.

    Most lines have no repeated terms, so each token maps directly to a posting. Positions of repeated
    terms are grouped within the line's row to avoid shuffling tokens.
    """
    pairs = transform(
        "tokens",
        lambda term, position: struct(term.alias("term"), position.alias("place")),
    )
    has_duplicates = array_size(array_distinct("tokens")) < array_size("tokens")
    groups, index = col("runs"), col("index")
    return (
        distinct_lines(log_events, "job_id", "line")
        .withColumn("tokens", tokens("line"))
        .withColumn(
            "runs",
            when(has_duplicates, let(sort_array(pairs), _group_positions_by_term)),
        )
        .select(
            "entry_id",
            "job_id",
            groups,
            posexplode(coalesce(groups["term"], "tokens")).alias("index", "term"),
        )
        .select(
            "term",
            "entry_id",
            "job_id",
            coalesce(groups[index]["positions"], array(index)).alias("positions"),
        )
    )


def scan_for_phrases(log_events: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Find the distinct lines that contain a phrase's tokens consecutively, with the number of `hits`.

    All phrases are matched in a single pass, and only the text of matching lines is shuffled.
    """
    # Tokens contain only letters, numbers and marks, so they need no regex escaping.
    hit_counts = (
        struct(
            lit(phrase).alias("phrase"),
            regexp_count(
                "padded", concat(lit(" (?="), token_text(lit(phrase)), lit(" )"))
            ).alias("hits"),
        )
        for phrase in dict.fromkeys(phrases)
    )
    with_matches = log_events.withColumn(
        "padded", concat(lit(" "), token_text("line"), lit(" "))
    ).withColumn(
        "matches", F.filter(array(*hit_counts), lambda match: match["hits"] > 0)
    )
    match_details = when(
        array_size("matches") > 0, struct(*STEP_KEY, "event_time", "line", "matches")
    ).alias("found")
    return (
        distinct_lines(with_matches, match_details)
        .select("entry_id", "found.*")
        .select("*", inline("matches"))
        .select("phrase", "entry_id", *STEP_KEY, "event_time", "line", "hits")
    )


def search_index(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Find each phrase's lines and `hits` in a stored `build_postings` index, reading only the phrases' terms."""
    query_terms = (
        index.sparkSession.range(1)
        .select(explode(lit(list(dict.fromkeys(phrases)))).alias("phrase"))
        .withColumn("size", array_size(tokens("phrase")))
        .select("*", posexplode(tokens("phrase")).alias("offset", "term"))
    )
    terms = [row.term for row in query_terms.collect()]
    return (
        index.filter(col("term").isin(terms))
        .join(broadcast(query_terms), "term")
        .withColumn("position", explode("positions"))
        .groupBy(
            "phrase",
            "entry_id",
            "job_id",
            "size",
            (col("position") - col("offset")).alias("start"),
        )
        .count()
        .filter(col("count") == col("size"))
        .groupBy("phrase", "entry_id", "job_id")
        .agg(count("*").cast("int").alias("hits"))
    )
