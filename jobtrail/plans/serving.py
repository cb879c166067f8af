"""Expected query service responses for each call in the access log."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.times import format_iso_timestamp
from jobtrail.model import EVENT_TYPES, LOGS, STATUS, WORKFLOW
from jobtrail.operators import serving, subscriptions
from jobtrail.operators.shards import union_streams
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import dispatch
from jobtrail.streaming.runner import await_queries


def _load_calls(data: Telemetry, *endpoints: str) -> DataFrame:
    return serving.get_endpoint_calls(data.table("api_calls"), *endpoints)


def _build_timelines(
    data: Telemetry, renderer: subscriptions.Renderer, *endpoints: str
) -> DataFrame:
    streams = {event_type: data.events(event_type) for event_type in EVENT_TYPES}
    return subscriptions.build_timelines(
        _load_calls(data, *endpoints), streams, renderer
    ).drop("job_id", "added_at")


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job's step statuses as of each status history call."""
    data = Telemetry(spark, folder)
    return serving.status_history(
        _load_calls(data, "status_history"), data.events(STATUS)
    )


def workflow_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job's step and status as of each workflow state call."""
    data = Telemetry(spark, folder)
    return serving.workflow_states(
        _load_calls(data, "workflow_state"), data.events(WORKFLOW)
    )


def log_history_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested page and the job's total line count as of each log history call."""
    data = Telemetry(spark, folder)
    return serving.log_pages(_load_calls(data, "log_history"), data.events(LOGS))


def job_timeline_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return replayed history followed by live events for each subscription to all of a job's events."""
    timelines = _build_timelines(
        Telemetry(spark, folder), subscriptions.headline, subscriptions.ALL
    )
    return timelines.withColumnRenamed("shown", "detail")


def job_timeline_one(spark: SparkSession, folder: str) -> DataFrame:
    """Return the replayed and live JSON frames for each subscription to a single event type."""
    return (
        _build_timelines(
            Telemetry(spark, folder), subscriptions.json_frame, *EVENT_TYPES
        )
        .withColumn("event_time", format_iso_timestamp("event_time"))
        .withColumnsRenamed({"event_time": "iso_time", "shown": "frame"})
    )


def live_event_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dispatcher on all three streams and return its deliveries to open subscriptions."""
    store = Warehouse.temporary(spark)
    await_queries(dispatch.dispatch(Telemetry(spark, folder), store))
    return dispatch.deliveries(store).read().drop("data")


def subscriber_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1000 queued events per subscriber, assuming no events are consumed."""
    data = Telemetry(spark, folder)
    events = union_streams(
        lambda event_type: data.events(event_type).select(
            "job_id", "added_at", "entry_id", "event_id"
        )
    )
    return subscriptions.backlog(
        _load_calls(data, *subscriptions.SUBSCRIPTION_ENDPOINTS), events
    )
