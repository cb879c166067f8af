"""Cluster failed steps by log tail and exit code, so that each cause only needs to be triaged once.

Failures with the same exit code and terms share a signature. A signature is merged into a more frequent one if their
weighted Jaccard similarity reaches a threshold. Weighted MinHash LSH generates candidates, and each signature is compared
with those in its buckets, most frequent first, until one matches. Vocabulary size and cluster count are unbounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobtrail.functions.statuses import is_failure
from jobtrail.functions.text import or_empty, severity, alphabetic_tokens
from jobtrail.operators.events import distinct_lines, latest_statuses
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import (
    STEP_KEY,
    first_per_key,
    grand_total,
    semi_join,
    skew_join,
    top_per_key,
)
from jobtrail.skew.ordered import numbered

TAIL_LINES = 3
MIN_SIMILARITY = 0.5
LABEL_TERMS = 5

# LSH bands per signature, with two samples each. Signatures with similarity 0.5 share a bucket with 99% probability.
NUM_BANDS = 16

# Factor by which the search depth within a bucket grows on each pass. Affects performance only, not the result.
LEADER_GROWTH = 4


def extract_failure_features(
    status_events: DataFrame, log_events: DataFrame, tail_lines: int = TAIL_LINES
) -> DataFrame:
    """Return the exit code, representative log line (`telling_line`) and `terms` of each failed step.

    The line and terms come from the last error anywhere in the log. If there is none, fall back to the last
    line and the terms of the last `tail_lines` lines.
    """
    failed_steps = latest_statuses(status_events, "status", "exit_code").filter(
        is_failure(col("status"))
    )
    failed_steps = materialize(failed_steps.select(*STEP_KEY, "exit_code"))
    lines = semi_join(
        distinct_lines(log_events, *STEP_KEY, "event_time", "line"),
        failed_steps,
        STEP_KEY,
    )
    flagged_lines = lines.withColumn(
        "is_error", severity(col("line")).eqNullSafe("error")
    )
    representative_line = min_by("line", "pos")
    text = when(bool_or("is_error"), representative_line).otherwise(
        array_join(collect_list("line"), " ")
    )
    log_tails = (
        top_per_key(
            flagged_lines,
            STEP_KEY,
            list(map(desc, ("is_error", "event_time", "entry_id"))),
            tail_lines,
        )
        .groupBy(*STEP_KEY)
        .agg(representative_line.alias("telling_line"), text.alias("text"))
    )
    terms = sort_array(array_distinct(alphabetic_tokens(or_empty("text"))))
    return failed_steps.join(log_tails, STEP_KEY, "left").select(
        *STEP_KEY, "exit_code", "telling_line", terms.alias("terms")
    )


def _build_signatures(failures: DataFrame) -> DataFrame:
    """Return each signature with its failure `count` and its term `weights` in descending order.

    A term's weight is its IDF scaled by (1 - 1 / document frequency). A term unique to one failure,
    usually a name or an ID, therefore gets no more weight than a term common to all failures.
    """
    signature_counts = materialize(
        failures.groupBy("signature", "exit_code", "terms").count()
    )
    signature_terms = signature_counts.withColumn(
        "term", explode_outer("terms")
    ).fillna("", ["term"])
    doc_frequencies = signature_terms.groupBy("term").agg(F.sum("count").alias("users"))
    idf = log1p(grand_total(signature_counts, "count") / col("users"))
    weights = doc_frequencies.withColumn(
        "weight", greatest(idf * (1 - 1 / col("users")), log(lit(2)))
    )
    sorted_weights = sort_array(
        collect_list(struct("weight", -col("users"), "term")), asc=False
    ).alias("weights")
    return (
        skew_join(signature_terms, weights, ["term"])
        .groupBy("signature", "exit_code", "count")
        .agg(sorted_weights)
    )


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per signature and LSH bucket, ranked (`pos`) with the most frequent (lowest `rarity`) first."""
    # Taking the minimum of exponential variates samples each term in proportion to its weight.
    exponential_sql = "-ln((shiftrightunsigned(xxhash64(w.term, band, {}), 12) + 0.5D) / pow(2, 52)) / w.weight".format
    sample_exprs = (
        f"array_min(transform(weights, w -> struct({exponential_sql(n)}, w.term AS term))).term"
        for n in range(2)
    )
    samples_sql = ", ".join(sample_exprs)
    bucket = expr(
        f"explode(transform(sequence(1, {NUM_BANDS}), band -> xxhash64(band, exit_code, {samples_sql})))"
    )
    members = signatures.select(
        bucket.alias("bucket"), (-col("count")).alias("rarity"), "signature"
    )
    return numbered(materialize(members), ["bucket"], ["rarity", "signature"])


def _filter_similar_pairs(
    pairs: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the distinct (signature, leader) pairs with weighted Jaccard similarity of at least `min_similarity`."""
    weights = signatures.select("signature", "weights")
    pairs = (
        pairs.select("signature", "leader")
        .distinct()
        .withColumn("other", col("leader.signature"))
    )
    pairs = skew_join(
        skew_join(pairs, weights, ["signature"]),
        weights.toDF("other", "other_weights"),
        ["other"],
    )
    weight_sum_sql = (
        "aggregate({}(weights, other_weights), 0D, (sum, w) -> sum + w.weight)".format
    )
    is_similar = expr(weight_sum_sql("array_intersect")) >= min_similarity * expr(
        weight_sum_sql("array_union")
    )
    return pairs.filter(is_similar).select("signature", "leader")


def _assign_parents(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Set each signature's `cluster` to the most frequent similar signature in its buckets, or to itself.

    Bucket members are tried as leaders in rank order. A member stays pending only while an untried leader could
    outrank its best match, so a group of similar signatures is resolved by its top-ranked member.
    """
    members = materialize(_assign_buckets(signatures))
    rank_key = struct("rarity", "signature")
    best_matches = members.select("signature", rank_key.alias("leader")).distinct()
    pending = members.filter("pos > 1")
    prev_depth, depth = 0, 1
    while not pending.isEmpty():
        leaders = members.filter(col("pos").between(prev_depth + 1, depth)).select(
            "bucket", rank_key.alias("leader")
        )
        pairs = skew_join(pending, leaders, ["bucket"]).filter(col("leader") < rank_key)
        matches = best_matches.unionByName(
            _filter_similar_pairs(pairs, signatures, min_similarity)
        )
        best_matches = materialize(first_per_key(matches, ["signature"], "leader"))
        next_leaders = members.filter(col("pos") == depth + 1).select(
            "bucket", rank_key.alias("upcoming")
        )
        unresolved = (
            skew_join(pending, next_leaders, ["bucket"])
            .join(best_matches, "signature")
            .filter("upcoming < leader")
        )
        pending = materialize(unresolved.select(*members.columns))
        prev_depth = depth
        depth = depth * LEADER_GROWTH
    return best_matches.select("signature", col("leader.signature").alias("cluster"))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each signature to its root by pointer jumping, doubling the distance covered on each pass."""
    while True:
        grandparents = materialize(
            skew_join(parents, parents.toDF("cluster", "further"), ["cluster"])
        )
        if grandparents.filter("further <> cluster").isEmpty():
            return parents
        parents = grandparents.selectExpr("signature", "further AS cluster")


def cluster_failures(
    failures: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Assign each `extract_failure_features` row a `cluster`, labelled with its most frequent signature's terms.

    `is_example` flags one failure with that signature. Failures with different exit codes never share a cluster.
    """
    failures = materialize(
        failures.withColumn("signature", xxhash64("exit_code", "terms"))
    )
    signatures = materialize(_build_signatures(failures))
    clustered = skew_join(
        failures,
        _resolve_roots(materialize(_assign_parents(signatures, min_similarity))),
        ["signature"],
    )
    step = struct(*STEP_KEY)
    label = array_join(F.slice("weights.term", 1, LABEL_TERMS), " ")
    summaries = (
        clustered.groupBy("cluster")
        .agg(
            count("*").alias("cluster_size"),
            F.min(when(expr("signature = cluster"), step)).alias("example"),
        )
        .join(
            signatures.select(col("signature").alias("cluster"), label.alias("label")),
            "cluster",
        )
    )
    is_example = (step == col("example")).alias("is_example")
    return skew_join(clustered, summaries, ["cluster"]).select(
        *STEP_KEY,
        "exit_code",
        "telling_line",
        "cluster",
        "label",
        "cluster_size",
        is_example,
    )
