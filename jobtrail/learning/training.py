"""Shared helpers for supervised models: time-based splits, L2-regularized fitting, and scoring with a saved model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

_PSEUDO_EXAMPLE_WEIGHT = 0.01


def split_by_time(
    examples: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set before `cutoff` and a test set at or after it."""
    is_before_cutoff = col(time_col) < lit(cutoff)
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def add_pseudo_examples(
    examples: DataFrame, labels: tuple[float, float], **neutral_features: Column
) -> DataFrame:
    """Append two low-weight pseudo-examples with `neutral_features` and distinct labels to examples with a `label`.

    These keep the model well defined when the training data is empty or has only one label value.
    """
    pseudo_examples = examples.sparkSession.range(1, numPartitions=1).withColumns(
        neutral_features
    )
    pseudo_examples = pseudo_examples.select(
        *neutral_features, explode(lit(list(labels))).alias("label")
    )
    weighted_examples = examples.select(
        *neutral_features, col("label").cast("double"), lit(1.0).alias("weight")
    )
    return weighted_examples.unionByName(
        pseudo_examples.withColumn("weight", lit(_PSEUDO_EXAMPLE_WEIGHT))
    )


def build_failure_classifier(
    num_examples: int, prior_variance: float
) -> LogisticRegression:
    """Build a logistic regression with a Gaussian prior (L2 penalty) that weakens as `num_examples` grows."""
    penalty = 1 / (prior_variance * max(num_examples, 1))
    return LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def fit_and_save(
    stages: Sequence[Estimator | Transformer], examples: DataFrame, path: str
) -> None:
    """Fit a pipeline and save it. Fails rather than overwriting an existing model at `path`."""
    Pipeline(stages=list(stages)).fit(examples).save(path)


def apply_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Add the output columns of the model saved at `path`."""
    return PipelineModel.load(path).transform(df)


def failure_probability() -> Column:
    """Extract the failure probability from the output of a `build_failure_classifier` model."""
    return vector_to_array(col("probability"))[1]
