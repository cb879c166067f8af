"""Predict a plugin's failure risk and run time from its submission alone.

Both models fit a per-image intercept, shrunk towards the global intercept when the image has
few runs, and use log-scaled resource requests as features. The per-image offsets are saved as a table and
joined at prediction time, so the number of images is unbounded.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from jobtrail.functions.times import DAY, MINUTE
from jobtrail.model import SUCCEEDED
from jobtrail.operators.events import plugin_spans
from jobtrail.operators.requests import REQUEST_FIELDS
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import zero_if_null, skew_join

RESOURCES = ("cpu_limit", "memory_limit", "gpu_limit", "number_of_workers")
REQUEST_COLUMNS = ("image", *RESOURCES)

_DEFAULTS = {
    field.name: field.default for field in REQUEST_FIELDS if field.name in RESOURCES
}
_MAX_PREDICTION_US = 36_500 * DAY


def get_finished_plugin_runs(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return the runs whose plugin has finished, with `failed` and `run_us` columns."""
    finished_spans = plugin_spans(status_events).filter(col("outcome").isNotNull())
    return runs.join(
        finished_spans.select(
            "job_id", (col("outcome") != SUCCEEDED).alias("failed"), "run_us"
        ),
        "job_id",
    )


def get_timed_successful_runs(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return successful plugin runs with a positive run time, as only these reflect the full workload."""
    return get_finished_plugin_runs(runs, status_events).filter(
        ~col("failed") & (col("run_us") > 0)
    )


def _log_scale_resource(resource: str) -> Column:
    return log1p(greatest(resource, lit(0))) - math.log1p(_DEFAULTS[resource])


def _fit(
    examples: DataFrame,
    label: Column,
    path: str,
    prior_runs: float,
    ridge: float,
    fallback: float,
) -> None:
    """Fit and save the model `label` = intercept + image offset + slopes x resources.

    The slopes are fitted by ridge regression on within-image variation. Each offset is shrunk as if the
    image had `prior_runs` additional average runs. With no examples, the model predicts `fallback`.
    """
    features = list(map(_log_scale_resource, RESOURCES))
    scatter_exprs = [
        covar_pop(x, y) * count("*") for x in features for y in (*features, label)
    ]
    image_stats = materialize(
        examples.groupBy("image").agg(
            count("*").alias("runs"),
            array(*map(avg, (*features, label))).alias("means"),
            array(*scatter_exprs).alias("scatter"),
        )
    )
    pooled_scatter = image_stats.agg(
        *(
            zero_if_null(F.sum(col("scatter")[index]))
            for index in range(len(scatter_exprs))
        )
    ).first()
    pooled_scatter = np.array(pooled_scatter).reshape(len(features), -1)
    slopes = np.linalg.solve(
        pooled_scatter[:, :-1] + ridge * np.eye(len(features)), pooled_scatter[:, -1]
    ).tolist()
    residual = col("means")[len(features)] - sum(
        slope * col("means")[index] for index, slope in enumerate(slopes)
    )
    weight = col("runs") / (col("runs") + prior_runs)
    intercept = image_stats.agg(
        coalesce(F.sum(weight * residual) / F.sum(weight), lit(fallback))
    ).first()[0]
    image_stats.select(
        "image", (weight * (residual - intercept)).alias("level")
    ).write.parquet(f"{path}/levels")
    one_row = examples.sparkSession.range(1, numPartitions=1)
    shared_params = one_row.select(
        lit(intercept).alias("overall"), lit(slopes).alias("slopes")
    )
    shared_params.write.parquet(f"{path}/shared")


def _with_prediction(runs: DataFrame, path: str) -> DataFrame:
    reader = runs.sparkSession.read
    intercept, slopes = reader.parquet(f"{path}/shared").first()
    prediction = (
        intercept
        + zero_if_null("level")
        + sum(
            slope * _log_scale_resource(name) for slope, name in zip(slopes, RESOURCES)
        )
    )
    return skew_join(
        runs, reader.parquet(f"{path}/levels"), ["image"], "left"
    ).withColumn("prediction", prediction)


def train_failure_risk(examples: DataFrame, path: str) -> None:
    """Train and save the failure risk model from the output of `get_finished_plugin_runs`."""
    _fit(
        examples,
        col("failed").cast("double"),
        path,
        prior_runs=6,
        ridge=200,
        fallback=0.5,
    )


def with_failure_risk(runs: DataFrame, path: str) -> DataFrame:
    """Add `risk`, the probability that the plugin fails, to rows with the `REQUEST_COLUMNS`."""
    risk = greatest(least("prediction", lit(1.0)), lit(0.0))
    return _with_prediction(runs, path).select(*runs.columns, risk.alias("risk"))


def train_run_time(examples: DataFrame, path: str) -> None:
    """Train and save a model of log-transformed run time from the output of `get_timed_successful_runs`."""
    _fit(
        examples,
        log("run_us"),
        path,
        prior_runs=0.1,
        ridge=0.1,
        fallback=math.log(MINUTE),
    )


def with_run_time(runs: DataFrame, path: str) -> DataFrame:
    """Add `predicted_us`, the plugin's typical run time, to rows with the `REQUEST_COLUMNS`."""
    predicted_us = greatest(least(exp("prediction"), lit(_MAX_PREDICTION_US)), lit(1))
    return _with_prediction(runs, path).select(
        *runs.columns, F.round(predicted_us).cast("long").alias("predicted_us")
    )
