"""Gradient-boosted trees for binary classification, trained on Spark histograms and scored as one SQL expression."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    xxhash64,
)

from jobtrail.llm.staging import stage
from jobtrail.scratch import scratch_scope


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. At most `max_rows` labelled rows, sampled by hash, are used."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0
    max_rows: int = 200_000


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes values <= its threshold to node 2n and the rest to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, numbers: bool = False, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf index if `numbers` is true."""
        if node not in self.splits:
            return str(node) if numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(numbers, 2 * node)}, {self.sql(numbers, 2 * node + 1)})"


@dataclass
class Ensemble:
    """A tree ensemble whose bias and leaf values sum to the log-odds of the positive class."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = " + ".join([f"{self.bias!r}D", *(tree.sql() for tree in self.trees)])
        return expr(f"1 / (1 + exp(-({margin})))")


def _compute_histograms(
    binned_df: DataFrame, features: Sequence[str], model: Ensemble, tree: Tree
) -> dict[tuple, list[tuple]]:
    """Return the sorted bins for each (leaf, feature), with their negative gradient and Hessian sums."""
    gradients_df = binned_df.withColumn("_p", model.probability()).select(
        expr(tree.sql(numbers=True)).alias("node"),
        expr("_positives - _rows * _p AS slope"),
        expr("_rows * _p * (1 - _p) AS curvature"),
        posexplode(array(*features)).alias("feature", "centre"),
    )
    # Round so that floating-point summation order cannot break ties between equally good splits.
    sums_df = gradients_df.groupBy("node", "feature", "centre").agg(
        F.round(F.sum("slope"), 6), F.round(F.sum("curvature"), 6)
    )
    histograms = defaultdict(list)
    for node, feature_index, *bin_stats in sorted(sums_df.collect()):
        histograms[node, features[feature_index]].append(bin_stats)
    return histograms


def _split_leaves(
    tree: Tree, histograms: dict[tuple, list[tuple]], params: BoostingParams
) -> bool:
    """Apply each leaf's best split if its gain exceeds `min_gain`. Return whether any leaf was split."""
    best_gains: dict[int, float] = {}
    for (node, feature), bins in histograms.items():
        centres, gradients, hessians = zip(*bins)
        grad_sum, hess_sum = sum(gradients), sum(hessians)
        for centre_pair, left_grad, left_hess in zip(
            pairwise(centres), accumulate(gradients), accumulate(hessians)
        ):
            child_stats = (left_grad, left_hess), (
                grad_sum - left_grad,
                hess_sum - left_hess,
            )
            gain = sum(
                g * g / (h + params.l2) for g, h in child_stats
            ) - grad_sum * grad_sum / (hess_sum + params.l2)
            if gain > best_gains.get(node, params.min_gain):
                best_gains[node], tree.splits[node] = gain, (
                    feature,
                    sum(centre_pair) / 2,
                )
                for child, (g, h) in enumerate(child_stats, 2 * node):
                    tree.values[child] = params.learning_rate * g / (h + params.l2)
    return bool(best_gains)


def _nearest_bin_centre(feature: str, centres: Sequence[float]) -> Column:
    cases = (
        f"if(`{feature}` <= {(low + high) / 2!r}D, {low!r}D, NULL), "
        for low, high in pairwise(centres)
    )
    return expr(f"coalesce({''.join(cases)}{centres[-1]!r}D)")


def _bin_features(
    sample_df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Round each feature to its nearest quantile, then count rows and positive labels per combination of bins."""
    probabilities = [step / num_bins for step in range(num_bins + 1)]
    quantiles = sample_df.select(
        *(percentile(name, probabilities) for name in features)
    ).first()
    centres = [
        _nearest_bin_centre(name, sorted(set(values))).alias(name)
        for name, values in zip(features, quantiles)
    ]
    return sample_df.groupBy(*centres).agg(
        count("*").alias("_rows"), count_if("_label").alias("_positives")
    )


def draw_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `key`. A pre-filter limits each task to roughly its share."""
    candidates_df = df.filter(pmod(xxhash64(key), lit(df.count() or 1)) < max_rows)
    return candidates_df.orderBy(xxhash64(key), *df.columns).limit(max_rows)


def train(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Fit a model of the boolean `label` on non-null numeric `features`, using Newton steps on the logistic loss.

    Each tree level runs one aggregation, which returns at most leaves x features x bins rows. Empty or
    single-class input produces a model with no trees, which predicts the smoothed base rate.
    """
    with scratch_scope():
        sample_df = stage(
            df.select(
                *(col(name).cast("double") for name in features),
                col(label).alias("_label"),
            )
        )
        total, positives = sample_df.select(count("*"), count_if("_label")).first()
        model = Ensemble(log((positives + 1) / (total - positives + 1)))
        if not 0 < positives < total:
            return model
        binned_df = stage(_bin_features(sample_df, features, params.bins))
        for _ in range(params.trees):
            tree = Tree()
            for _ in range(params.depth):
                if not _split_leaves(
                    tree, _compute_histograms(binned_df, features, model, tree), params
                ):
                    break
            if not tree.splits:
                break
            model.trees.append(tree)
        return model
