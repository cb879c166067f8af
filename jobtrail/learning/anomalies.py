"""Anomaly scores for each step's log relative to its peers, the steps with the same image and type.

Volume, wording and timing are each scored as a robust z-score around the peer median, so that extreme
outliers do not mask each other. The fewer logs an image has, the more its baseline is shrunk towards
the baseline for the step type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from jobtrail.functions.text import or_empty, alphabetic_tokens
from jobtrail.functions.times import SECOND, micros_between
from jobtrail.operators.events import distinct_lines, latest_statuses
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, zero_if_null, skew_join
from jobtrail.skew.ordered import running_last, running

# Weight of the step-type prior, as an equivalent number of logs from one image.
PRIOR_PEERS = 4
# Minimum score at which a step is flagged as anomalous.
THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR_FACTOR = 1.349
# Lower bound on a metric's spread, so that nearly identical peers do not inflate small deviations.
_MIN_SPREAD = 0.2

_PEER_KEY = ["image", "job_type"]
_TYPE_KEY = ["job_type"]


def _summarize_step_activity(lines: DataFrame) -> DataFrame:
    """Return each step's line count, time from first to last line, and longest gap between consecutive lines."""
    order_cols = ["event_time", "entry_id"]
    return (
        running(
            lines.select(*STEP_KEY, *order_cols),
            STEP_KEY,
            order_cols,
            previous=running_last(col("event_time")).before,
        )
        .groupBy(*STEP_KEY)
        .agg(
            count("*").alias("lines"),
            micros_between(F.min("event_time"), F.max("event_time")).alias("span_us"),
            zero_if_null(F.max(micros_between("previous", "event_time"))).alias(
                "pause_us"
            ),
        )
    )


def _with_peer_counts(steps: DataFrame, status_events: DataFrame) -> DataFrame:
    """Add `image`, the step count per image and type (`peers`), and the step count per type (`kin`)."""
    images = latest_statuses(status_events.filter(col("image") != ""), "image").select(
        *STEP_KEY, "image"
    )
    steps = materialize(
        steps.join(images, STEP_KEY, "left").withColumn("image", or_empty("image"))
    )
    peer_counts = steps.groupBy(*_PEER_KEY).agg(count("*").alias("peers"))
    type_counts = steps.groupBy(*_TYPE_KEY).agg(count("*").alias("kin"))
    return skew_join(skew_join(steps, peer_counts, _PEER_KEY), type_counts, _TYPE_KEY)


def _shrink_estimate(image_estimate: Column, type_estimate: Column) -> Column:
    """Shrink a per-image estimate towards the estimate for the step type."""
    return (col("peers") * image_estimate + PRIOR_PEERS * type_estimate) / (
        col("peers") + PRIOR_PEERS
    )


def _compute_mean_surprisal(lines: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each step's mean word surprisal, where surprisal is -log(fraction of peers that use the word)."""
    word_counts = (
        lines.select(*STEP_KEY, explode(alphabetic_tokens("line")).alias("word"))
        .groupBy(*STEP_KEY, "word")
        .count()
    )
    word_stats = word_counts = materialize(
        skew_join(
            word_counts, steps.select(*STEP_KEY, "image", "peers", "kin"), STEP_KEY
        )
    )
    for keys, size_col, output_col in (
        (_PEER_KEY, "peers", "own"),
        (_TYPE_KEY, "kin", "usual"),
    ):
        doc_frequencies = word_counts.groupBy(*keys, "word").agg(
            (count("*") / F.max(size_col)).alias(output_col)
        )
        word_stats = skew_join(word_stats, doc_frequencies, [*keys, "word"])
    surprisal = -log(_shrink_estimate(col("own"), col("usual")))
    return word_stats.groupBy(*STEP_KEY).agg(
        (F.sum(surprisal * col("count")) / F.sum("count")).alias("surprise")
    )


def score_steps(status_events: DataFrame, log_events: DataFrame) -> DataFrame:
    """Return z-scores for each step with log lines, plus the largest magnitude (`score`) and its name (`reason`).

    Volume and timing are signed; wording is clipped at zero, so only rarer-than-usual wording counts.
    `peers` is the number of logs with the step's image and type.
    """
    lines = materialize(
        distinct_lines(log_events, *STEP_KEY, "event_time", "line").drop("event_id")
    )
    steps = _with_peer_counts(_summarize_step_activity(lines), status_events)
    metrics = {
        "volume": log("lines"),
        "rarity": zero_if_null("surprise"),
        "span": log1p(col("span_us") / SECOND),
        "pause": log1p(col("pause_us") / (60 * SECOND)),
    }
    step_metrics = materialize(
        steps.join(_compute_mean_surprisal(lines, steps), STEP_KEY, "left").withColumns(
            metrics
        )
    )

    def compute_quartiles(keys: list[str], output_col: str) -> DataFrame:
        quartiles = (
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in metrics
        )
        return step_metrics.groupBy(*keys).agg(struct(*quartiles).alias(output_col))

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (
            _shrink_estimate(col("own")[name][index], col("usual")[name][index])
            for index in range(3)
        )
        return (col(name) - median) / greatest(
            (q3 - q1) / _NORMAL_IQR_FACTOR, lit(_MIN_SPREAD)
        )

    span_z = robust_z_score("span")
    pause_z = robust_z_score("pause")
    z_scores = {
        "volume": robust_z_score("volume"),
        "wording": greatest(robust_z_score("rarity"), lit(0.0)),
        "timing": when(pause_z > F.abs(span_z), pause_z).otherwise(span_z),
    }
    max_deviation = greatest(
        *(
            struct(F.abs(f"{name}_z").alias("score"), lit(name).alias("reason"))
            for name in z_scores
        )
    )
    return (
        skew_join(
            skew_join(step_metrics, compute_quartiles(_PEER_KEY, "own"), _PEER_KEY),
            compute_quartiles(_TYPE_KEY, "usual"),
            _TYPE_KEY,
        )
        .withColumns({f"{name}_z": value for name, value in z_scores.items()})
        .select(
            *STEP_KEY,
            "image",
            "peers",
            "lines",
            "span_us",
            "pause_us",
            *(f"{name}_z" for name in z_scores),
        )
        .withColumns(
            {
                "score": max_deviation["score"],
                "reason": max_deviation["reason"],
                "anomalous": max_deviation["score"] >= THRESHOLD,
            }
        )
    )
