"""Log analytics: tails of failed steps, tracebacks, message patterns and completeness checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    struct,
    substring_index,
    when,
)

from jobtrail.functions.statuses import is_failure, is_terminal
from jobtrail.functions.text import TRACEBACK_HEADER, message_pattern
from jobtrail.operators.events import (
    distinct_lines,
    deduplicate_events,
    latest_statuses,
)
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import (
    STEP_KEY,
    semi_join,
    zero_if_null,
    skew_join,
    top_per_key,
)
from jobtrail.skew.ordered import running_last, running

LOG_ORDER = ["event_time", "entry_id"]


def get_last_lines(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return each step's last `max_lines` lines, numbered oldest first by a 1-based `pos`."""
    latest_lines = top_per_key(
        lines, STEP_KEY, [desc(name) for name in LOG_ORDER], max_lines
    )
    return latest_lines.withColumn(
        "pos", F.max("pos").over(Window.partitionBy(*STEP_KEY)) - col("pos") + 1
    )


def get_failure_log_tails(
    status_events: DataFrame, log_events: DataFrame, max_lines: int = 20
) -> DataFrame:
    """Return the deduplicated log tail of each failed step. A step without lines gets one row with `pos` 0."""
    failed_steps = latest_statuses(status_events, "status", "exit_code").filter(
        is_failure(col("status"))
    )
    failed_steps = materialize(failed_steps.select(*STEP_KEY, "status", "exit_code"))
    lines = distinct_lines(log_events, *STEP_KEY, "event_time", "line")
    return failed_steps.join(
        get_last_lines(semi_join(lines, failed_steps, STEP_KEY), max_lines),
        STEP_KEY,
        "left",
    ).select(
        *STEP_KEY,
        zero_if_null("pos").alias("pos"),
        "status",
        "exit_code",
        "entry_id",
        "event_time",
        "line"
    )


def extract_tracebacks(log_events: DataFrame) -> DataFrame:
    """Return one row per traceback with its header entry, indented body size and closing exception line.

    A line belongs to a traceback if it is a header or the previous unindented line is one. This lets
    a regular aggregation summarize tracebacks of any length.
    """
    line = col("line")
    is_header = line.startswith(TRACEBACK_HEADER)
    is_indented = line.startswith(" ") | line.startswith("\t")
    header = when(is_header, struct(*LOG_ORDER))
    lines = materialize(
        distinct_lines(log_events, *STEP_KEY, "event_time", "line").drop("event_id")
    )
    candidate_lines = materialize(semi_join(lines, lines.filter(is_header), STEP_KEY))
    previous_unindented = running_last(
        when(~is_indented, struct(header.alias("header")))
    ).before
    closing_line = F.max(when(~is_indented & ~is_header, line))
    return (
        running(candidate_lines, STEP_KEY, LOG_ORDER, above=previous_unindented)
        .select(coalesce(header, "above.header").alias("trace"), *STEP_KEY, "line")
        .filter(col("trace").isNotNull())
        .groupBy("trace.entry_id", *STEP_KEY, "trace.event_time")
        .agg(
            count_if(is_indented).alias("body_lines"),
            count_if(line.startswith("  File ")).alias("frames"),
            substring_index(closing_line, ":", 1).alias("exception"),
            closing_line.alias("closing_line"),
        )
    )


def summarize_message_patterns(log_events: DataFrame) -> DataFrame:
    """Return line and job counts, time range and earliest example per step type and masked message pattern."""
    per_job = (
        distinct_lines(log_events, *STEP_KEY, "event_time", "line")
        .groupBy(*STEP_KEY, message_pattern("line").alias("pattern"))
        .agg(
            count("*").alias("lines"),
            F.min(struct(*LOG_ORDER, "line")).alias("first"),
            F.max("event_time").alias("last_at"),
        )
    )
    return per_job.groupBy("job_type", "pattern").agg(
        F.sum("lines").alias("lines"),
        count("*").alias("jobs"),
        F.min("first")["event_time"].alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("first")["line"].alias("example"),
    )


def check_log_completeness(
    status_events: DataFrame, log_events: DataFrame
) -> DataFrame:
    """Classify each step by whether it has logs, an end-of-stream marker, and lines after that marker."""
    events = materialize(
        deduplicate_events(log_events, *STEP_KEY, "eos").drop("event_id")
    )
    first_eos = (
        events.filter("eos")
        .groupBy(*STEP_KEY)
        .agg(F.min("entry_id").alias("closed_by"))
    )
    is_line = ~col("eos")
    log_stats = (
        skew_join(events, first_eos, STEP_KEY, "left")
        .groupBy(*STEP_KEY)
        .agg(
            count_if(is_line).alias("lines"),
            count_if(is_line & (col("entry_id") > col("closed_by"))).alias(
                "late_lines"
            ),
            bool_or("eos").alias("closed"),
        )
    )
    verdict = (
        when(col("status").isNull(), "no_status")
        .when(col("lines").isNull(), "no_logs")
        .when(col("late_lines") > 0, "late_lines")
        .when(col("closed"), "complete")
        .when(is_terminal(col("status")), "missing_eos")
        .otherwise("open")
    )
    return (
        latest_statuses(status_events, "status")
        .join(log_stats, STEP_KEY, "full")
        .select(*STEP_KEY, "status", "lines", "late_lines", verdict.alias("verdict"))
        .fillna(0)
    )
