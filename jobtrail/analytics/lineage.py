"""Run lineage from input and output directories, with downstream failure impact and critical paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from jobtrail.functions.statuses import is_failure
from jobtrail.operators.events import latest_statuses, plugin_spans
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import skew_join, union_all
from jobtrail.skew.ordered import running_last, running

# Run columns required by the functions below, in addition to `job_id` and `request_id`.
DIRECTORY_COLUMNS = ("input_dirs", "output_dir")

HOPS_PER_ITERATION = 3


def with_parents(runs: DataFrame) -> DataFrame:
    """Add `parent`: the latest earlier run that wrote this run's input directory, or null.

    Reads and writes of each directory are scanned together in request order, so the cost of a
    heavily used directory stays proportional to its row count.
    """
    run_columns = runs.drop(*DIRECTORY_COLUMNS).columns
    accesses = array(
        struct(col("input_dirs").alias("folder"), lit(False).alias("writes")),
        struct(col("output_dir").alias("folder"), lit(True).alias("writes")),
    )
    last_writer = running_last(
        when(col("writes") & (col("folder") != ""), struct(*run_columns))
    )
    directory_accesses = materialize(runs.select(*run_columns, inline(accesses)))
    return (
        running(
            directory_accesses, ["folder"], ["request_id", "writes"], parent=last_writer
        )
        .filter(~col("writes"))
        .select(*run_columns, "parent")
    )


def resolve_roots(
    runs: DataFrame, weight: Column, parent_is_marked: Column
) -> DataFrame:
    """Resolve each run's root by following the `parent` links from `with_parents`.

    Adds `root_job_id`, `depth`, `chain_weight` (the sum of `weight` over the run and its ancestors) and
    `mark` (the `job_id` of the nearest marked ancestor and its `distance`). Uses pointer jumping: each
    iteration extends an unresolved chain three times with the known chain of its next ancestor, so
    chains of length n take log4(n) iterations. Resolved chains are not materialized again.
    """

    def build_mark(job_id_column: str, distance: Column) -> Column:
        return struct(
            col(job_id_column).alias("job_id"), distance.cast("long").alias("distance")
        )

    chains = runs.withColumns(
        {
            "next": col("parent.job_id"),
            "root_job_id": col("job_id"),
            "depth": lit(0).cast("long"),
            "chain_weight": weight.cast("long"),
            "mark": when(parent_is_marked, build_mark("parent.job_id", lit(1))),
        }
    )
    hops_to_next = col("depth") + 1
    inherited_mark = build_mark(
        "rest.mark.job_id", hops_to_next + col("rest.mark.distance")
    )
    merged_columns = {
        "next": col("rest.next"),
        "root_job_id": col("rest.root_job_id"),
        "depth": hops_to_next + col("rest.depth"),
        "chain_weight": col("chain_weight") + col("rest.chain_weight"),
        "mark": coalesce("mark", when(col("rest.mark").isNotNull(), inherited_mark)),
    }
    is_unresolved = col("next").isNotNull()
    updates = {
        name: when(is_unresolved, value).otherwise(col(name))
        for name, value in merged_columns.items()
    }
    resolved: list[DataFrame] = []
    while True:
        chains = materialize(chains)
        all_chains = union_all([*resolved, chains])
        resolved.append(chains.filter(~is_unresolved))
        chains = chains.filter(is_unresolved)
        if chains.isEmpty():
            return all_chains.drop("next")
        chain_lookup = all_chains.select(
            col("job_id").alias("link"), struct(*merged_columns).alias("rest")
        )
        for _ in range(HOPS_PER_ITERATION):
            # Chains resolved mid-iteration join on their own job ID to avoid skew from null join keys.
            keyed_chains = chains.withColumn("link", coalesce("next", "job_id"))
            chains = (
                skew_join(keyed_chains, chain_lookup, ["link"])
                .withColumns(updates)
                .drop("link", "rest")
            )


def compute_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's parent, root and depth in its lineage tree."""
    resolved = resolve_roots(with_parents(runs), lit(0), lit(False))
    return resolved.select(
        "job_id", col("parent.job_id").alias("parent_job_id"), "root_job_id", "depth"
    )


def failure_impact(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return runs downstream of a failed plugin, with the nearest failed ancestor and the failed ancestor count."""
    plugin_statuses = latest_statuses(
        status_events.filter(col("job_type") == "plugin"), "status"
    )
    flagged_runs = runs.join(
        plugin_statuses.select("job_id", is_failure(col("status")).alias("failed")),
        "job_id",
        "left",
    )
    parent_failed = col("parent.failed").eqNullSafe(True)
    return (
        resolve_roots(with_parents(flagged_runs), parent_failed, parent_failed)
        .filter(col("mark").isNotNull())
        .select(
            "job_id",
            col("mark.job_id").alias("failed_job_id"),
            "mark.distance",
            col("chain_weight").alias("failed_ancestors"),
        )
    )


def find_critical_paths(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return the run count, total plugin runtime and longest path by runtime for each lineage tree."""
    timed_runs = runs.join(
        plugin_spans(status_events).select("job_id", "run_us"), "job_id", "left"
    )
    weighted_runs = timed_runs.withColumn("run_us", greatest("run_us", lit(0)))
    return (
        resolve_roots(with_parents(weighted_runs), col("run_us"), lit(False))
        .groupBy("root_job_id")
        .agg(
            count("*").alias("jobs"),
            F.sum("run_us").alias("total_us"),
            F.max("chain_weight").alias("critical_us"),
            max_by("job_id", struct("chain_weight", bitwise_not("request_id"))).alias(
                "last_job_id"
            ),
        )
    )
