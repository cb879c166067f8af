"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from jobtrail.llm.staging import stage, stage_result
from jobtrail.skew.keyed import skew_join


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_join(edges_df, _min_neighbours(edges_df, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_join(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, component) for each node linked to another by an (a, b) edge; a component's id is its minimum node.

    Edges are undirected and may be duplicated. Neighbours are only ever aggregated to their minimum, so no
    task materialises an adjacency list. The number of iterations grows logarithmically with component size.
    """

    def compute_components() -> DataFrame:
        oriented_df = pairs_df.filter("a <> b").select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        edges_df = stage(oriented_df)
        while not _is_star_forest(edges_df):
            edges_df = stage(_small_star(_large_star(edges_df)))
        return edges_df.select(
            explode(array("high", "low")).alias("node"), col("low").alias("component")
        ).distinct()

    return stage_result(pairs_df.sparkSession, compute_components)


def with_component(
    df: DataFrame, node_column: str, components_df: DataFrame, output_column: str
) -> DataFrame:
    """Set `output_column` to the component id of `node_column`. An isolated node is its own component."""
    lookup_df = components_df.select(
        col("node").alias(node_column), col("component").alias("_component")
    )
    return (
        skew_join(df, lookup_df, [node_column], "left")
        .withColumn(output_column, coalesce("_component", node_column))
        .drop("_component")
    )
