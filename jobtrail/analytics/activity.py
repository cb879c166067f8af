"""Event-time activity metrics: windowed counts, sessions, log gaps and log drain times.

Each metric is split into a mergeable partial aggregate and a final result derived from it.
The streaming monitors persist the partial aggregates, so late events are never dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from jobtrail.functions.text import byte_count
from jobtrail.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    add_micros,
)
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, skew_join, union_all
from jobtrail.skew.ordered import KeyOrder, running_max, running_last, running, total

STATUS_COUNT_KEY = ["window_start", "source", "job_type", "status"]
BURST_KEY = ["job_id", "window_start"]
CONTAINER = [*STEP_KEY, "container_name"]


def count_statuses_by_hour(reports: DataFrame) -> DataFrame:
    """Count status reports and non-zero exit codes per clock hour, source, step type and status."""
    return (
        reports.withColumn("window_start", floor_time("event_time", HOUR))
        .groupBy(*STATUS_COUNT_KEY)
        .agg(
            count("*").alias("events"),
            count_if(col("exit_code") != 0).alias("nonzero_exits"),
        )
    )


def count_severities_by_window(
    lines: DataFrame, slide_minutes: int = 5, slides_per_window: int = 2
) -> DataFrame:
    """Count lines, errors and warnings per job and sliding window. Requires a `severity` column."""
    slide_us = slide_minutes * MINUTE
    window_starts = array(
        *(
            add_micros(floor_time("event_time", slide_us), -i * slide_us)
            for i in range(slides_per_window)
        )
    )
    return (
        lines.withColumn("window_start", explode(window_starts))
        .groupBy(*BURST_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(col("severity") == "error").alias("errors"),
            count_if(col("severity") == "warn").alias("warnings"),
        )
    )


def summarize_log_progress(log_events: DataFrame) -> DataFrame:
    """Aggregate log volume, last line time, and end-of-stream state and arrival time per container."""
    is_line = ~col("eos")
    return log_events.groupBy(*CONTAINER).agg(
        count_if(is_line).alias("lines"),
        F.sum(when(is_line, byte_count("line")).otherwise(0)).alias("bytes"),
        F.max(when(is_line, col("event_time"))).alias("last_line_at"),
        bool_or("eos").alias("eos_seen"),
        F.min(when(col("eos"), col("added_at"))).alias("flushed_at"),
    )


def compute_line_spans(lines: DataFrame, window_seconds: int) -> DataFrame:
    """Return the first and last event time and the line count per step and tumbling window (`period`).

    A gap within a window cannot exceed the window length, so gaps longer than `window_seconds` can be
    detected from the spans alone. A step has at most one span per window, regardless of log volume.
    """
    return lines.groupBy(
        *STEP_KEY, floor_time("event_time", window_seconds * SECOND).alias("period")
    ).agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        count("*").alias("lines"),
    )


def merge_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a step's spans (from `compute_line_spans`) and existing sessions at most `gap_seconds` apart."""
    session_aggs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("lines").alias("lines"),
    )
    order = KeyOrder(
        materialize(spans.groupBy(*STEP_KEY, "first_at").agg(*session_aggs[1:])),
        STEP_KEY,
        ["first_at"],
    )
    df = order.scan(order.rows, reached=running_max(col("last_at")).before)
    is_new_session = micros_between("reached", "first_at") > gap_seconds * SECOND
    return (
        order.scan(df, session=total(is_new_session.cast("int")))
        .groupBy(*STEP_KEY, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def find_log_gaps(
    steps: DataFrame, spans: DataFrame, now: datetime, threshold_seconds: int
) -> DataFrame:
    """Find intervals longer than `threshold_seconds` in which a running step logged nothing.

    `steps` must have `started_at` and `ended_at`. `spans` must come from `compute_line_spans` with a
    window of at most `threshold_seconds`.
    """
    step_intervals = steps.withColumn("stop", coalesce("ended_at", lit(now))).filter(
        col("stop") > col("started_at")
    )
    boundaries = union_all(
        df.select(*STEP_KEY, explode(array(*time_columns)).alias("silent_until"))
        for df, time_columns in (
            (step_intervals, ("started_at", "stop")),
            (spans, ("first_at", "last_at")),
        )
    )
    is_in_interval = col("silent_until").between(col("started_at"), col("stop"))
    activity_times = materialize(
        skew_join(boundaries.distinct(), step_intervals, STEP_KEY).filter(
            is_in_interval
        )
    )
    is_ongoing = col("ended_at").isNull() & (col("silent_until") == col("stop"))
    return (
        running(
            activity_times,
            STEP_KEY,
            ["silent_until"],
            silent_from=running_last(col("silent_until")).before,
        )
        .filter(
            micros_between("silent_from", "silent_until") > threshold_seconds * SECOND
        )
        .select(*STEP_KEY, "silent_from", "silent_until", is_ongoing.alias("ongoing"))
    )


def compute_log_drain_times(
    terminal_reports: DataFrame, eos_events: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each terminal report to its step's earliest end-of-stream marker within `tolerance_seconds`.

    `terminal_reports` must have `ended_at`. This is a forward as-of join: each report is shifted to the
    start of its tolerance window and unioned with the markers. A scan in descending time order then
    assigns each report the last marker seen.
    """
    tolerance_us = tolerance_seconds * SECOND
    probes = terminal_reports.select(
        "entry_id",
        *STEP_KEY,
        "status",
        "ended_at",
        add_micros("ended_at", -tolerance_us).alias("at"),
    )
    markers = eos_events.select("entry_id", *STEP_KEY, col("event_time").alias("at"))
    timeline = materialize(
        union_all([probes, markers]).withColumn("is_marker", col("ended_at").isNull())
    )
    next_marker = running_last(when(col("is_marker"), struct("entry_id", "at")))
    drain_us = micros_between("ended_at", "marker.at")
    return (
        running(
            timeline,
            STEP_KEY,
            ["at", "is_marker", "entry_id"],
            descending=True,
            marker=next_marker,
        )
        .filter(~col("is_marker"))
        .select(
            "entry_id",
            *STEP_KEY,
            "status",
            "ended_at",
            when(drain_us <= tolerance_us, col("marker.entry_id")).alias(
                "eos_entry_id"
            ),
            when(drain_us <= tolerance_us, drain_us).alias("drain_us"),
        )
    )
