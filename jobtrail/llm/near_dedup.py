"""Detect near-duplicate documents by self-joining a binary trie of SimHash fingerprints.

Pairs of trie nodes are expanded level by level and pruned once their prefixes exceed the maximum Hamming
distance. Spark traverses the top of the trie as a DataFrame of node pairs. Once both nodes of a pair are small,
a single task finishes the traversal, so dense regions simply stay distributed for more levels. Fingerprints are
deduplicated first, and each task returns a spanning forest of its matches rather than all pairs in a group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline_outer,
    lit,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from jobtrail.llm.batches import Batches, map_batches
from jobtrail.llm.bit_trie import BitTrie, find_near_pairs, build_spanning_forest
from jobtrail.llm.columns import (
    DOCUMENT_KEY,
    PassthroughColumns,
    ascii_lower,
    document_key_columns,
    or_empty,
    extract_words,
)
from jobtrail.llm.components import connected_components, with_component
from jobtrail.llm.fingerprints import BITS, simhash
from jobtrail.llm.staging import stage, stage_result
from jobtrail.skew.keyed import first_per_key, semi_join, skew_join, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SUBTRIE_SIZE = 1 << 18

# Trie levels expanded in the first and later iterations. The first produces enough pairs to parallelise the work.
FIRST_STEP, STEP = 4, 2


def fingerprint_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint), using SimHash over the XXH64 of each ASCII-lowercased shingle.

    A text with fewer than `shingle_words` words is a single shingle. Null or wordless texts have fingerprint zero.
    """
    words = extract_words(ascii_lower(or_empty(text_column)))
    words_df = docs.select(
        *document_key_columns(col(id_column), col(text_column)), words.alias("words")
    )
    num_shingles = greatest(size("words") - (shingle_words - 1), lit(1))
    word_columns = [f"word{index}" for index in range(shingle_words)]
    word_slices = [
        F.slice("words", index + 1, num_shingles).alias(name)
        for index, name in enumerate(word_columns)
    ]
    shingles_df = words_df.select(*DOCUMENT_KEY, inline_outer(arrays_zip(*word_slices)))
    feature = when(
        col(word_columns[0]).isNotNull(), xxhash64(concat_ws(" ", *word_columns))
    )
    return simhash(
        shingles_df.select(*DOCUMENT_KEY, feature.alias("feature")), DOCUMENT_KEY
    )


def _trie_node_id(depth: int) -> Column:
    return shiftrightunsigned("fingerprint", BITS - depth).alias("node")


def _join_node_column(
    pairs_df: DataFrame, nodes_df: DataFrame, column: str
) -> DataFrame:
    """Join a column of `nodes_df` onto both sides of the (a, b) pairs, as `a_<column>` and `b_<column>`."""
    for side in "ab":
        pairs_df = skew_join(
            pairs_df,
            nodes_df.select(
                col("node").alias(side), col(column).alias(f"{side}_{column}")
            ),
            [side],
        )
    return pairs_df


def _expand_node_pairs(
    pairs_df: DataFrame, nodes_df: DataFrame, step: int, max_distance: int
) -> DataFrame:
    """Expand each pair to its descendant pairs `step` levels down, keeping those within `max_distance` bits."""
    parent = shiftrightunsigned("node", step).alias("node")
    children_df = nodes_df.groupBy(parent).agg(collect_list("node").alias("children"))
    return (
        _join_node_column(pairs_df, children_df, "children")
        .select(explode("a_children").alias("a"), "b_children")
        .select("a", explode("b_children").alias("b"))
        .filter(f"a <= b AND bit_count(a ^ b) <= {max_distance}")
    )


def _join_subtries(batches: Batches, depth: int, max_distance: int) -> Batches:
    for batch in batches:
        for is_self_join, a, b in zip(
            batch["same"].to_pylist(), batch["a_values"], batch["b_values"]
        ):
            left = BitTrie(a.values.to_numpy())
            right = left if is_self_join else BitTrie(b.values.to_numpy())
            fingerprints = (
                left.values
                if is_self_join
                else np.sort(np.concatenate([left.values, right.values]))
            )
            edges = build_spanning_forest(
                fingerprints, find_near_pairs(left, right, depth, max_distance)
            )
            yield pa.record_batch(
                [endpoints.view(np.int64) for endpoints in edges], names=["a", "b"]
            )


def _find_subtrie_links(
    pairs_df: DataFrame, members_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Find near-duplicate edges within pairs of small subtries, processing each pair in a single task."""
    subtries_df = (
        _filter_paired_members(members_df, pairs_df)
        .groupBy("node")
        .agg(collect_list("fingerprint").alias("values"))
    )
    subtrie_pairs_df = _join_node_column(pairs_df, subtries_df, "values")
    # Rows are expensive to process for their size, so set the partition count explicitly rather than by data size.
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subtrie_pairs_df = subtrie_pairs_df.repartition(
        num_partitions, "a", "b"
    ).selectExpr("a = b AS same", "a_values", "b_values")
    return map_batches(
        subtrie_pairs_df,
        partial(_join_subtries, depth=depth, max_distance=max_distance),
        "a long, b long",
    )


def _filter_paired_members(members_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    return semi_join(
        members_df, pairs_df.select(explode(array("a", "b")).alias("node")), ["node"]
    )


def find_fingerprint_links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all `fingerprint` pairs within `max_distance` bits.

    A task holds at most two nodes of `subtrie_size` fingerprints at a time. That size does not affect the components.
    """
    spark = fingerprints_df.sparkSession

    def traverse_trie() -> DataFrame:
        remaining_df = stage(fingerprints_df.select("fingerprint").distinct())
        pairs_df = spark.range(1).selectExpr("id AS a", "id AS b")
        depth = 0
        step = FIRST_STEP
        edge_dfs = []
        while True:
            depth += step
            members_df = remaining_df.select("fingerprint", _trie_node_id(depth))
            nodes_df = stage(members_df.groupBy("node").count())
            pair_sizes_df = _join_node_column(
                _expand_node_pairs(pairs_df, nodes_df, step, max_distance),
                nodes_df,
                "count",
            )
            level_df = stage(
                pair_sizes_df.select(
                    "a",
                    "b",
                    (greatest("a_count", "b_count") <= subtrie_size).alias("small"),
                )
            )
            edge_dfs.append(
                _find_subtrie_links(
                    level_df.filter("small").drop("small"),
                    members_df,
                    depth,
                    max_distance,
                )
            )
            pairs_df = level_df.filter("NOT small").drop("small")
            step = STEP
            if pairs_df.isEmpty():
                return union_all(edge_dfs)
            remaining_df = stage(_filter_paired_members(members_df, pairs_df))

    if subtrie_size < 1 or max_distance < 0:
        raise ValueError("subtrie_size must be positive and max_distance not negative")
    return stage_result(spark, traverse_trie)


def _group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    fingerprints_df = stage(fingerprints_df)
    components_df = connected_components(
        find_fingerprint_links(fingerprints_df, max_distance, subtrie_size)
    )
    return with_component(fingerprints_df, "fingerprint", components_df, "group")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_size: int = SUBTRIE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), linking documents with fingerprints within `max_distance` bits.

    `component_id` is the minimum id in the connected component. Rows with the same id and text are deduplicated.
    Null or wordless texts share fingerprint zero and are linked like any other. Documents with null ids can
    connect others, but their ids are ignored when choosing `component_id`. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    members_df = _group_fingerprints(
        fingerprint_documents(docs, shingle_words, id_column, text_column),
        max_distance,
        subtrie_size,
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members_df, component_ids_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_size: int = SUBTRIE_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group from `find_near_duplicate_groups`.

    Rows are returned unchanged. If several rows share that id and text, only one is kept.
    """
    members_df = _group_fingerprints(
        fingerprint_documents(docs, shingle_words, id_column, text_column),
        max_distance,
        subtrie_size,
    )
    canonical_df = first_per_key(
        members_df, ["group"], asc_nulls_last("doc_id"), "text_hash"
    )
    passthrough = PassthroughColumns(docs)
    keyed_df = passthrough.rows.withColumn(
        "document",
        struct(*document_key_columns(passthrough[id_column], passthrough[text_column])),
    )
    matched_df = keyed_df.join(
        canonical_df.select(struct(*DOCUMENT_KEY).alias("document")),
        "document",
        "left_semi",
    )
    return passthrough.restore(first_per_key(matched_df, ["document"], "document"))
