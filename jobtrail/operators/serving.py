"""Batch computation of query service API responses.

Each response is computed from the events ingested as of the call's `read_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from jobtrail.functions.times import format_iso_timestamp
from jobtrail.model import JOB_TYPES, NOT_FOUND
from jobtrail.operators.events import (
    STATUS_DETAILS,
    deduplicate_events,
    lines,
    recency_order,
    filter_reports,
)
from jobtrail.operators.paging import paginate_latest_lines
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import semi_join, union_all
from jobtrail.skew.ordered import Running, running_max, running_min, running

DEFAULT_PAGE_LINES = 1000


def get_endpoint_calls(api_calls: DataFrame, *endpoints: str) -> DataFrame:
    """Return the calls to the given endpoints, deduplicated because the access log may repeat rows."""
    return api_calls.filter(col("endpoint").isin(*endpoints)).distinct()


def _aggregate_as_of_read(
    calls: DataFrame, events: DataFrame, **aggregates: Running
) -> DataFrame:
    """For each call, aggregate its job's events as of `read_at`, using a union instead of a range join."""
    call_markers = calls.select("call_id", "job_id", col("read_at").alias("added_at"))
    combined = union_all(
        [semi_join(events, calls, ["job_id"]), call_markers]
    ).withColumns(
        {"is_call": col("call_id").isNotNull(), "id": coalesce("call_id", "entry_id")}
    )
    aggregated = running(
        materialize(combined), ["job_id"], ["added_at", "is_call", "id"], **aggregates
    )
    return aggregated.filter("is_call").select("call_id", "job_id", *aggregates)


def stored_statuses(
    calls: DataFrame, status_events: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the latest status per step of each call's job, ordered oldest first by a 1-based `pos`."""
    row = struct("event_time", "entry_id", "job_type", *columns).alias("row")
    events = filter_reports(status_events).select(
        "job_id", "added_at", "entry_id", struct(*recency_order(), row).alias("report")
    )
    latest_by_step = {
        step: running_max(when(col("report.row.job_type") == step, col("report")))
        for step in JOB_TYPES
    }
    oldest_first = sort_array(
        array_compact(array(*(col(step)["row"] for step in JOB_TYPES)))
    )
    return (
        _aggregate_as_of_read(calls, events, **latest_by_step)
        .select("call_id", "job_id", posexplode(oldest_first).alias("index", "row"))
        .select("call_id", (col("index") + 1).alias("pos"), "job_id", "row.*")
    )


def status_history(calls: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return each step's stored row for status history calls. Superseded statuses are not retained."""
    latest_statuses = stored_statuses(calls, status_events, *STATUS_DETAILS)
    return latest_statuses.withColumn(
        "updated_iso", format_iso_timestamp("event_time")
    ).drop("event_time", "entry_id")


def workflow_states(calls: DataFrame, workflow_events: DataFrame) -> DataFrame:
    """Return the job's step and status for each workflow state call. Unknown jobs get the status 'not_found'."""
    event = struct("entry_id", "event_time", "current_step", "workflow_status").alias(
        "event"
    )
    events = deduplicate_events(workflow_events, "job_id", "added_at", event).drop(
        "event_id"
    )
    return _aggregate_as_of_read(
        calls, events, first=running_min(col("event")), last=running_max(col("event"))
    ).select(
        "call_id",
        "job_id",
        "last.current_step",
        coalesce("last.workflow_status", lit(NOT_FOUND)).alias("status"),
        col("first.event_time").alias("created_at"),
        col("last.event_time").alias("updated_at"),
    )


def log_pages(calls: DataFrame, log_events: DataFrame) -> DataFrame:
    """Return a page of the latest lines, oldest first, and the total line count for each log history call."""
    page_requests = calls.withColumns(
        {
            "skip": greatest("page_offset", lit(0)),
            "take": greatest(coalesce("page_limit", lit(DEFAULT_PAGE_LINES)), lit(0)),
        }
    )
    log_lines = lines(log_events).select(
        "job_id", "added_at", "entry_id", "job_type", "event_time", "line"
    )
    return paginate_latest_lines(page_requests, log_lines).drop("added_at")
