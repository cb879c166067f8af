"""Machine learning queries. Predictive models are trained on examples before `cut`, saved, and applied to later ones."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobtrail.learning import anomalies, clusters, log_failures, plugins, templates
from jobtrail.learning.training import split_by_time
from jobtrail.model import LOGS, STATUS
from jobtrail.operators import requests
from jobtrail.plans.moments import LAST_MONTH
from jobtrail.scratch import materialize
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse


def _train_and_score_holdout(
    examples: DataFrame,
    time_col: str,
    cut: datetime,
    train: Callable[[DataFrame, str], None],
    score: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    training_set, holdout_set = split_by_time(materialize(examples), time_col, cut)
    model_path = Warehouse.temporary(examples.sparkSession).path("model")
    train(training_set, model_path)
    return score(holdout_set, model_path)


def _load_runs(data: Telemetry) -> DataFrame:
    return requests.parse_accepted_requests(
        data.table("workflow_requests"), *plugins.REQUEST_COLUMNS
    )


def plugin_failure_risk(
    spark: SparkSession, folder: str, cut: datetime = LAST_MONTH
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each holdout submission."""
    data = Telemetry(spark, folder)
    examples = plugins.get_finished_plugin_runs(_load_runs(data), data.events(STATUS))
    predictions = _train_and_score_holdout(
        examples,
        "created_at",
        cut,
        plugins.train_failure_risk,
        plugins.with_failure_risk,
    )
    return predictions.select("job_id", "failed", "risk")


def plugin_runtime_model(
    spark: SparkSession, folder: str, cut: datetime = LAST_MONTH
) -> DataFrame:
    """Return the predicted and actual run time of each successful holdout submission."""
    data = Telemetry(spark, folder)
    examples = plugins.get_timed_successful_runs(_load_runs(data), data.events(STATUS))
    predictions = _train_and_score_holdout(
        examples, "created_at", cut, plugins.train_run_time, plugins.with_run_time
    )
    return predictions.select("job_id", "run_us", "predicted_us")


def failure_from_logs(
    spark: SparkSession, folder: str, cut: datetime = LAST_MONTH
) -> DataFrame:
    """Return the log-based failure score and actual outcome of each holdout plugin run."""
    data = Telemetry(spark, folder)
    examples = log_failures.build_labelled_logs(data.events(STATUS), data.events(LOGS))
    predictions = _train_and_score_holdout(
        examples, "ended_at", cut, log_failures.train, log_failures.with_score
    )
    return predictions.select("job_id", "failed", "score")


def failure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster failed steps by similarity and flag one representative example per cluster."""
    data = Telemetry(spark, folder)
    return clusters.cluster_failures(
        clusters.extract_failure_features(data.events(STATUS), data.events(LOGS))
    )


def log_template_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover log message templates and their variable fields from token statistics."""
    return templates.discover_templates(Telemetry(spark, folder).events(LOGS))


def log_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each step's log for volume, content and timing anomalies relative to logs from the same image."""
    data = Telemetry(spark, folder)
    return anomalies.score_steps(data.events(STATUS), data.events(LOGS))
