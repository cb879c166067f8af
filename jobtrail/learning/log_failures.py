"""Predict plugin failure from the words in its log.

The severity rules only detect lines explicitly marked as errors. This model also learns which benign-looking
messages correlate with failure and which error-like ones do not. Each word is weighted by its log odds ratio of
failure, shrunk towards zero when few logs contain it. A logistic regression then classifies each log from its
maximum, minimum and mean word weight and its fractions of error and warning lines.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log, posexplode_outer

from jobtrail.functions.text import severity, alphabetic_tokens
from jobtrail.learning import training
from jobtrail.model import SUCCEEDED
from jobtrail.operators.events import distinct_lines, plugin_spans
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import zero_if_null, skew_join

# Smooth each word's counts with this many pseudo-logs at the overall failure rate.
PRIOR_LOGS = 4

_LEVELS = ("error", "warn")
_FEATURES = (
    "most_alarming",
    "least_alarming",
    "mean_weight",
    *(f"{level}_share" for level in _LEVELS),
)


def tokenize_plugin_logs(log_events: DataFrame) -> DataFrame:
    """Return one row per job and `word` in its plugin log. Sum `lines`, `error` and `warn` by job for line counts."""
    lines = distinct_lines(log_events, "job_id", "job_type", "line").filter(
        col("job_type") == "plugin"
    )
    classified_lines = lines.withColumn("severity", severity(col("line")))
    words = classified_lines.select(
        "job_id",
        "severity",
        posexplode_outer(alphabetic_tokens("line")).alias("place", "word"),
    )
    is_line_start = zero_if_null("place") == 0
    severity_counts = (
        count_if(is_line_start & (col("severity") == level)).alias(level)
        for level in _LEVELS
    )
    by_word = words.fillna("", ["word"]).groupBy("job_id", "word")
    return by_word.agg(count_if(is_line_start).alias("lines"), *severity_counts)


def build_labelled_logs(status_events: DataFrame, log_events: DataFrame) -> DataFrame:
    """Return the `tokenize_plugin_logs` rows of finished plugins, with `ended_at` and the `failed` label."""
    finished_spans = plugin_spans(status_events).filter(col("outcome").isNotNull())
    labels = finished_spans.select(
        "job_id", "ended_at", (col("outcome") != SUCCEEDED).alias("failed")
    )
    return skew_join(tokenize_plugin_logs(log_events), labels, ["job_id"])


def _build_job_features(
    logs: DataFrame, path: str, excluded_logs: int, excluded_failures: Column
) -> DataFrame:
    """Compute `_FEATURES` per job from the saved word counts, excluding the log's own contribution (leave-one-out)."""
    failures = col("failures") - excluded_failures
    rate = col("rate")
    successes = col("logs") - excluded_logs - failures
    weight = zero_if_null(
        log(
            (failures + PRIOR_LOGS * rate)
            / (successes + PRIOR_LOGS * (1 - rate))
            * (1 - rate)
            / rate
        )
    )
    severity_ratios = (F.sum(level) / F.sum("lines") for level in _LEVELS)
    feature_exprs = (F.max(weight), F.min(weight), avg(weight), *severity_ratios)
    features = [expr.alias(name) for name, expr in zip(_FEATURES, feature_exprs)]
    logs_with_counts = skew_join(
        logs, logs.sparkSession.read.parquet(f"{path}/words"), ["word"], "left"
    )
    return logs_with_counts.groupBy(*logs.drop("word", "lines", *_LEVELS).columns).agg(
        *features
    )


def train(examples: DataFrame, path: str) -> None:
    """Train on the output of `build_labelled_logs` and save the word count table and the regression model."""
    num_jobs, num_failed = (
        examples.select("job_id", "failed")
        .distinct()
        .agg(count("*"), count_if("failed"))
        .first()
    )
    word_counts = examples.groupBy("word").agg(
        count("*").alias("logs"), count_if("failed").alias("failures")
    )
    word_counts.withColumn(
        "rate", lit((num_failed + 1) / (num_jobs + 2))
    ).write.parquet(f"{path}/words")
    job_features = _build_job_features(
        examples, path, 1, col("failed").cast("int")
    ).withColumn("label", col("failed"))
    training_data = materialize(
        training.add_pseudo_examples(
            job_features, (0.0, 1.0), **dict.fromkeys(_FEATURES, lit(0.0))
        )
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        training.build_failure_classifier(num_jobs, prior_variance=4),
    ]
    training.fit_and_save(stages, training_data, f"{path}/regression")


def with_score(logs: DataFrame, path: str) -> DataFrame:
    """Return one row per job in the `tokenize_plugin_logs` output, with its failure probability as `score`."""
    job_features = _build_job_features(logs, path, 0, lit(0))
    predictions = training.apply_saved_model(job_features, f"{path}/regression")
    return predictions.select(
        *job_features.drop(*_FEATURES).columns,
        training.failure_probability().alias("score"),
    )
