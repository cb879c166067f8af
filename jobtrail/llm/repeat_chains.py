"""Extend repeats that are maximal within a zone to repeats that are maximal across the corpus.

A long or heavily duplicated passage spans several zones, each of which reports a partial repeat. Overlapping
partial repeats whose occurrences differ only by a constant offset are merged first. The results are then extended
in both directions while all their occurrences match. Groups are reduced only to sums, minima and maxima, so no
task has to collect all occurrences of a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    expr,
    min_by,
    struct,
    xxhash64,
)

from jobtrail.llm.columns import DOCUMENT_KEY
from jobtrail.llm.staging import stage
from jobtrail.skew.keyed import skew_join, union_all

# Bytes compared on each side of a repeat in the first pass, and the multiplier for each subsequent pass.
FIRST_REACH, REACH_GROWTH = 64, 8


def _merge_chains(partial_repeats: DataFrame) -> DataFrame:
    """Merge each chain of overlapping groups into its first group, with the combined length (at most one document)."""
    anchors = partial_repeats.groupBy("group_id").agg(F.min("start").alias("anchor"))
    grouped = skew_join(partial_repeats, anchors, ["group_id"]).groupBy(
        "group_id", "anchor", "length"
    )
    offsets_hash = bit_xor(xxhash64(*DOCUMENT_KEY, expr("start - anchor")))
    groups = grouped.agg(
        struct(count("*"), F.min("doc_id"), offsets_hash).alias("shape")
    )
    window_spec = Window.partitionBy("shape").orderBy("anchor", "length")
    end = expr("anchor + length")
    after_gap = col("anchor") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chained = groups.withColumn("after_gap", after_gap).withColumn(
        "chain", count_if("after_gap").over(window_spec)
    )
    chains = chained.groupBy("shape", "chain").agg(
        min_by("group_id", struct("anchor", "length")).alias("group_id"),
        (F.max(end) - F.min("anchor")).alias("length"),
    )
    return skew_join(
        partial_repeats.drop("length"),
        chains.select("group_id", "length"),
        ["group_id"],
    )


def _with_text_fields(
    occurrences: DataFrame, documents: DataFrame, **fields: str
) -> DataFrame:
    """Add `fields`, SQL expressions over `place` (an occurrence) and `text`. Each document's text is joined only once."""
    value_columns = occurrences.drop(*DOCUMENT_KEY).columns
    occurrences_by_doc = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*value_columns)).alias("places")
    )
    fields_sql = ", ".join(
        [
            *(f"place.{name} AS {name}" for name in value_columns),
            *(f"{v} AS {k}" for k, v in fields.items()),
        ]
    )
    inline_expr = f"inline(transform(places, place -> struct({fields_sql})))"
    return documents.join(occurrences_by_doc, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY, inline_expr
    )


def _common_prefix_length_expr(column: str) -> str:
    """Build SQL for the common prefix length, in bytes, of a group's hex strings. Comparing min and max is sufficient."""
    matches = f"zip_with(split(min({column}), ''), split(max({column}), ''), (a, b) -> a <=> b)"
    return f"least(array_position(array_append({matches}, false), false) - 1, length(min({column}))) DIV 2 AS {column}"


def _extend_groups(
    groups: DataFrame, documents: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend each group by up to `context_bytes` on each side, setting `may_grow` if it reaches that limit."""
    contexts = _with_text_fields(
        groups,
        documents,
        before=f"reverse(hex(substring(text, greatest(place.start - {context_bytes}, 0) + 1, least(place.start, {context_bytes}))))",
        after=f"hex(substring(text, place.start + place.length + 1, {context_bytes}))",
    )
    extensions = contexts.groupBy("group_id").agg(
        expr(_common_prefix_length_expr("before")),
        expr(_common_prefix_length_expr("after")),
    )
    return skew_join(groups, extensions, ["group_id"]).selectExpr(
        "group_id",
        *DOCUMENT_KEY,
        "start - before AS start",
        "before + length + after AS length",
        f"greatest(before, after) = {context_bytes} AS may_grow",
    )


def extend_to_maximal_repeats(
    partial_repeats: DataFrame, documents: DataFrame
) -> DataFrame:
    """Extend each group as far as possible without losing an occurrence, and return (group_id, length, doc_id, start).

    `partial_repeats` has columns (group_id, length, doc_id, text_hash, start), and `documents` provides the binary
    `text`. The number of passes is logarithmic in the longest extension.
    """
    pending = stage(_merge_chains(stage(partial_repeats.distinct())))
    completed = []
    context_bytes = FIRST_REACH
    while not completed or not pending.isEmpty():
        extended = stage(_extend_groups(pending, documents, context_bytes))
        completed.append(extended.filter("NOT may_grow"))
        pending = extended.filter("may_grow").drop("may_grow")
        context_bytes = context_bytes * REACH_GROWTH
    occurrences = (
        union_all(completed).select(*DOCUMENT_KEY, "start", "length").distinct()
    )
    with_group_ids = _with_text_fields(
        occurrences,
        documents,
        group_id="sha2(substring(text, place.start + 1, place.length), 256)",
    )
    return with_group_ids.select("group_id", "length", "doc_id", "start").distinct()
