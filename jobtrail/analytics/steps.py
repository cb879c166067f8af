"""Step analytics: stale and unconfirmed reports, reliability, concurrency and resource usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_micros,
    trunc,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from jobtrail.functions.statuses import confirmed_status, is_confirmation, is_terminal
from jobtrail.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    micros_between,
    utc_day,
)
from jobtrail.model import SUCCEEDED
from jobtrail.operators import kubernetes
from jobtrail.operators.events import (
    deduplicate_events,
    plugin_spans,
    recency_order,
    filter_reports,
    step_spans,
    filter_terminal_reports,
)
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, zero_if_null, skew_join
from jobtrail.skew.ordered import (
    exact_percentiles,
    running_max,
    running_last,
    running,
    total,
)

# Exit code after SIGKILL, which in a container usually indicates an out-of-memory (OOM) kill.
KILLED_EXIT_CODE = 137


def find_stale_reports(status_events: DataFrame) -> DataFrame:
    """Find reports that are no newer than the stored report when they arrive.

    `hides_end` flags a stale terminal report whose stored status is non-terminal.
    """
    reports = materialize(
        filter_reports(status_events).select(
            *STEP_KEY, "entry_id", "event_id", "event_time", "status"
        )
    )
    stored_report = running_max(struct(*recency_order(), "event_id", "status")).before
    lag_us = micros_between("event_time", "stored.event_time")
    is_duplicate = col("event_id") == col("stored.event_id")
    return (
        running(reports, STEP_KEY, ["entry_id"], stored=stored_report)
        .filter(lag_us >= 0)
        .select(
            "entry_id",
            *STEP_KEY,
            "status",
            col("stored.status").alias("stored_status"),
            when(is_duplicate, "resent")
            .when(lag_us == 0, "tie")
            .otherwise("late")
            .alias("reason"),
            lag_us.alias("behind_us"),
            (is_terminal(col("status")) & ~is_terminal(col("stored.status"))).alias(
                "hides_end"
            ),
        )
    )


def unconfirmed_terminals(
    status_events: DataFrame, timeout_seconds: int = 10
) -> DataFrame:
    """Find deduplicated terminal reports confirmed after the timeout or never (null `delay_us`)."""
    events = materialize(
        status_events.select(
            "event_id", "entry_id", *STEP_KEY, "status", "event_time", "added_at"
        )
    )
    join_keys = [*STEP_KEY, "event_time", "confirmation"]
    confirmations = (
        events.filter(is_confirmation(col("status")))
        .withColumnRenamed("status", "confirmation")
        .groupBy(*join_keys)
        .agg(F.min("added_at").alias("confirmed_at"))
    )
    terminal_reports = filter_terminal_reports(
        deduplicate_events(events, *STEP_KEY, "status", "event_time", "added_at")
    )
    delay_us = col("delay_us")
    return (
        skew_join(
            terminal_reports.withColumn(
                "confirmation", confirmed_status(col("status"))
            ),
            confirmations,
            join_keys,
            "left",
        )
        .select(
            "entry_id",
            *STEP_KEY,
            "status",
            "event_time",
            micros_between("added_at", "confirmed_at").alias("delay_us"),
        )
        .filter(delay_us.isNull() | (delay_us > timeout_seconds * SECOND))
    )


def image_reliability(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Compute per-image counts of total, ended, failed and OOM runs, and runtime percentiles of successful runs."""
    out_of_memory = bool_or(
        (col("message") == "oom") | (col("exit_code") == KILLED_EXIT_CODE)
    ).alias("oom")
    plugin_runs = runs.join(
        plugin_spans(status_events, out_of_memory), "job_id", "left"
    )
    plugin_runs = materialize(plugin_runs.select("image", "outcome", "oom", "run_us"))
    counts = plugin_runs.groupBy("image").agg(
        count("*").alias("runs"),
        count("outcome").alias("ended"),
        count_if(col("outcome") != SUCCEEDED).alias("failed"),
        count_if("oom").alias("out_of_memory"),
    )
    percentiles = exact_percentiles(
        plugin_runs.filter(col("outcome") == SUCCEEDED),
        ["image"],
        "run_us",
        p50_us=50,
        p95_us=95,
    )
    return counts.withColumn("failure_rate", try_divide("failed", "ended")).join(
        percentiles, "image", "left"
    )


def compute_daily_peak_concurrency(status_events: DataFrame) -> DataFrame:
    """Compute peak concurrency, when it was first reached, and total busy time per day and step type.

    Uses a sweep line: each step contributes +1 at its start and -1 at its end, with an extra boundary
    at every midnight. The running sum of these deltas is constant between consecutive boundaries.
    """
    spans = materialize(
        step_spans(status_events)
        .filter(col("run_us") > 0)
        .select(
            "job_type",
            unix_micros("started_at").alias("start"),
            unix_micros("ended_at").alias("end"),
        )
    )
    deltas = spans.select(
        "job_type", stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "change")
    )
    day_boundaries = (
        spans.groupBy("job_type")
        .agg(
            sequence(
                floor_div(F.min("start"), DAY), floor_div(F.max("end"), DAY)
            ).alias("days")
        )
        .select("job_type", explode("days").alias("day"))
        .select("job_type", (col("day") * DAY).alias("at"), lit(0).alias("change"))
    )
    boundaries = (
        deltas.unionByName(day_boundaries)
        .groupBy("job_type", "at")
        .agg(F.sum("change").alias("change"))
    )
    boundaries = materialize(boundaries)
    concurrency = col("level")
    interval_start = timestamp_micros("since")
    return (
        running(
            boundaries,
            ["job_type"],
            ["at"],
            level=total(col("change")).before,
            since=running_last(col("at")).before,
        )
        .filter(concurrency > 0)
        .groupBy(utc_day(interval_start).alias("day"), "job_type")
        .agg(
            F.max(concurrency).alias("peak"),
            min_by(interval_start, struct(-concurrency, "since")).alias("peak_at"),
            F.sum(concurrency * (col("at") - col("since"))).alias("busy_us"),
        )
    )


def compute_usage_by_user(runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Sum the reserved core, memory and GPU hours of plugin steps per user and start month."""

    def sum_reserved_hours(limit_column: str, divisor: int = 1) -> Column:
        reserved = (
            col("run_us").cast("decimal(38, 0)")
            * col("number_of_workers")
            * col(limit_column)
        )
        return F.sum(reserved).cast("double") / (HOUR * divisor)

    return (
        runs.join(plugin_spans(status_events).filter(col("run_us") > 0), "job_id")
        .groupBy("auid", trunc(utc_day("started_at"), "month").alias("month"))
        .agg(
            count("*").alias("runs"),
            sum_reserved_hours("cpu_limit", divisor=1000).alias("core_hours"),
            sum_reserved_hours("memory_limit").alias("memory_mb_hours"),
            sum_reserved_hours("gpu_limit").alias("gpu_hours"),
        )
    )


def detect_failure_spikes(
    status_events: DataFrame,
    baseline_days: int = 14,
    min_failures: int = 3,
    factor: int = 2,
) -> DataFrame:
    """Count ended and failed steps per day and step type, and flag failure spikes.

    A `spike` has at least `min_failures` failures and a failure rate above `factor` times the rate
    over the preceding `baseline_days`.
    """
    daily_counts = (
        step_spans(filter_terminal_reports(status_events))
        .groupBy(utc_day("ended_at").alias("day"), "job_type")
        .agg(
            count("*").alias("ended"),
            count_if(col("outcome") != SUCCEEDED).alias("failed"),
        )
    )
    baseline_window = (
        Window.partitionBy("job_type")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            f"base_{name}": zero_if_null(F.sum(name).over(baseline_window))
            for name in ("ended", "failed")
        }
    )
    ended, failed, base_ended, base_failed = (
        col(name).cast("decimal(18, 0)")
        for name in ("ended", "failed", "base_ended", "base_failed")
    )
    return with_baseline.withColumn(
        "spike",
        (failed >= min_failures) & (failed * base_ended > factor * base_failed * ended),
    )


def node_failure_rates(pods: DataFrame) -> DataFrame:
    """Compute each node's pod count and the number and share of pods that failed to start or exited with an error."""

    def last_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col("seq")))

    pod_outcomes = pods.groupBy("uid").agg(
        last_non_null(col("node")).alias("node"),
        bool_or(kubernetes.blocked_container().isNotNull()).alias("was_blocked"),
        (
            last_non_null(kubernetes.main_container_state()["terminated"]["exit_code"])
            != 0
        ).alias("has_crashed"),
    )
    return (
        pod_outcomes.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            count("*").alias("pods"),
            count_if("was_blocked").alias("blocked"),
            count_if("has_crashed").alias("crashed"),
            (count_if(col("was_blocked") | col("has_crashed")) / count("*")).alias(
                "failure_rate"
            ),
        )
    )
