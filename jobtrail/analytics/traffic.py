"""Stream traffic metrics: payload quality, shard skew, ingest lag and sketch-based log statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile_approx,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from jobtrail.functions.text import byte_count, tokens
from jobtrail.functions.times import micros_between, utc_day
from jobtrail.operators.events import lines
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import grand_total, zero_if_null, top_per_key
from jobtrail.sources.payloads import MALFORMED, MISSING, SCHEMA_MISMATCH, is_valid

# HyperLogLog sketches with this precision have an average relative error below 1%.
HLL_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.03% of the total token count.
MAX_TRACKED_TERMS = 10_000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 256


def compute_daily_payload_quality(parsed: DataFrame) -> DataFrame:
    """Count missing, malformed, schema-mismatched, duplicate and new entries per stream and arrival day.

    A single aggregation with two grouping sets counts entries by problem and finds the day each
    event ID was first seen.
    """
    entries = parsed.select(
        "event_type",
        "entry_id",
        "problem",
        utc_day("added_at").alias("day"),
        when(is_valid(), col("event_id")).alias("event_id"),
    )
    by_id = ["event_type", "event_id"]
    by_problem = ["event_type", "day", "problem"]
    grouped_counts = entries.groupingSets(
        [by_id, by_problem], "event_type", "event_id", "day", "problem"
    ).agg(count("*").alias("count"), min_by("day", "entry_id").alias("first_day"))
    entry_count = when(col("day").isNotNull(), col("count"))
    problems = (MISSING, MALFORMED, SCHEMA_MISMATCH)
    return (
        grouped_counts.groupBy("event_type", "first_day")
        .agg(
            F.sum(entry_count).alias("entries"),
            *(
                zero_if_null(F.sum(when(col("problem") == problem, entry_count))).alias(
                    problem
                )
                for problem in problems
            ),
            (
                zero_if_null(F.sum(when(is_valid(), entry_count))) - count("event_id")
            ).alias("resent"),
            count("event_id").alias("fresh"),
        )
        .withColumnRenamed("first_day", "day")
    )


def get_top_jobs_by_shard(parsed: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each shard's top jobs by event count, with their share of the shard and its share of the stream."""
    job_totals = materialize(
        parsed.filter(is_valid())
        .groupBy("shard", "job_id")
        .agg(count("*").alias("events"), F.sum(byte_count("data")).alias("bytes"))
    )
    shard_totals = job_totals.groupBy("shard").agg(
        F.sum("events").alias("shard_events")
    )
    return (
        top_per_key(job_totals, ["shard"], [desc("events"), "job_id"], top_n)
        .join(shard_totals, "shard")
        .select(
            "shard",
            "pos",
            "job_id",
            "events",
            "bytes",
            (col("events") / col("shard_events")).alias("job_share"),
            (col("shard_events") / grand_total(job_totals, "events")).alias(
                "shard_share"
            ),
        )
    )


def compute_daily_ingest_lag(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the lag from event time to arrival, per stream and arrival day."""
    lag_us = micros_between("event_time", "added_at")
    percents = (50, 95, 99)
    estimates = percentile_approx(
        lag_us, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return events.groupBy("event_type", utc_day("added_at").alias("day")).agg(
        count("*").alias("events"),
        *(
            estimates[index].alias(f"p{percent}_us")
            for index, percent in enumerate(percents)
        ),
        F.max(lag_us).alias("max_us"),
    )


def summarize_log_activity(log_events: DataFrame) -> DataFrame:
    """Count lines and estimate distinct jobs and messages per day, per month and overall ('all').

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    # Hash the values because the sketch would otherwise skip empty strings.
    daily_sketches = (
        lines(log_events)
        .groupBy(utc_day("event_time").cast("string").alias("day"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(xxhash64("job_id"), HLL_BITS).alias("jobs"),
            hll_sketch_agg(xxhash64("line"), HLL_BITS).alias("messages"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array("day", substring_index("day", "-", 2), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("jobs", "messages")
            ),
        )
    )


def find_frequent_terms(log_events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find terms whose estimated count is at least `min_share` of all tokens.

    Only fixed-size sketches are shuffled, which avoids shuffling the long tail of numbers and IDs.
    """
    if min_share * MAX_TRACKED_TERMS < 10:
        raise ValueError(
            f"a share of {min_share} is too small to estimate from {MAX_TRACKED_TERMS} tracked terms"
        )
    sketch = call_function(
        "approx_top_k_accumulate", col("term"), lit(MAX_TRACKED_TERMS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_TERMS)
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    # Group by a constant in the final merge so that input without tokens produces no rows.
    return (
        lines(log_events)
        .select(explode(tokens("line")).alias("term"))
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("count"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("count").alias("total_tokens"))
        .select(inline(candidates).alias("term", "occurrences"), "total_tokens")
        .filter(col("occurrences") >= col("total_tokens") * min_share)
    )
