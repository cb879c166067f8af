"""Streaming queries that maintain tables for dashboards and alerts.

Events can arrive days late and duplicates months late, so there is no watermark, which would drop
them. Spark's state store tracks the ids seen so far. Deduplicated events are rolled up into
mergeable aggregates in warehouse tables, and each batch recomputes only the affected keys.
Results therefore depend neither on lateness nor on batch boundaries.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    least,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from jobtrail.analytics import activity
from jobtrail.concurrency import run_concurrently
from jobtrail.functions.statuses import is_terminal
from jobtrail.functions.text import severity
from jobtrail.functions.times import SECOND, add_micros
from jobtrail.model import LOGS, STATUS
from jobtrail.operators.events import (
    deduplicate_events,
    lines,
    filter_reports,
    step_spans,
    filter_terminal_reports,
)
from jobtrail.operators.shards import union_streams
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, skew_join, union_all
from jobtrail.sources.payloads import EVENT_FORMATS, decode_events
from jobtrail.sources.tables import KeyedTable, Table
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

_STEP_SCHEMA = "job_id string, job_type string"
_SEVERITY_COUNTS_SCHEMA = "job_id string, window_start timestamp, lines bigint, errors bigint, warnings bigint"
_STEP_LIFETIMES_SCHEMA = f"{_STEP_SCHEMA}, started_at timestamp, ended_at timestamp"
_LINE_SPANS_SCHEMA = (
    f"{_STEP_SCHEMA}, period timestamp, first_at timestamp, last_at timestamp"
)


def first_arrivals(
    events: DataFrame, *columns: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Return an update-mode stream of the earliest entry for each event id, with the given columns.

    `dropDuplicates` would keep an arbitrary row among duplicates in a batch, and would shuffle all rows for
    an id to one task. An aggregation keeps the earliest and combines duplicates before the shuffle. Its result
    is re-emitted whenever a duplicate arrives; `_start_deduplicated_query` filters those rows out.
    """
    first_entry = min_by(struct("entry_id", *columns), "entry_id").alias("first")
    return (
        events.groupBy(*within, "event_id").agg(first_entry).select(*within, "first.*")
    )


def _start_deduplicated_query(
    store: Warehouse,
    name: str,
    process_batch: Callable[[Warehouse, DataFrame], None],
    every: str | None,
    deduped: DataFrame,
) -> StreamingQuery:
    """Call `process_batch` with each batch's `first_arrivals` rows above the `entry_id` high-water mark."""

    def process_new_rows(store: Warehouse, firsts: DataFrame) -> None:
        tagged = (
            firsts
            if "event_type" in firsts.columns
            else firsts.withColumn("event_type", lit(""))
        )
        offsets = store.table(
            f"monitors/{name}_positions", "event_type string, position bigint"
        )
        max_offsets = (
            offsets.read()
            .groupBy("event_type")
            .agg(F.max("position").alias("position"))
        )
        new_rows = tagged.join(broadcast(max_offsets), "event_type", "left").filter(
            "position IS NULL OR entry_id > position"
        )
        run_concurrently(
            store.spark,
            lambda: process_batch(store, new_rows.drop("event_type", "position")),
            lambda: offsets.append(
                tagged.groupBy("event_type").agg(F.max("entry_id").alias("position"))
            ),
        )

    return runner.start(store, name, process_new_rows, every, "update", firsts=deduped)


def _filter_near_new_events(
    df: DataFrame,
    new_events: DataFrame,
    start_col: str,
    end_col: str,
    margin_seconds: int,
) -> DataFrame:
    """Keep rows whose `start_col` to `end_col` interval is within `margin_seconds` of their step's span of new events."""
    bounds = new_events.groupBy(*STEP_KEY).agg(
        F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")
    )
    margin_us = margin_seconds * SECOND
    is_near = (col(end_col) >= add_micros("earliest", -margin_us)) & (
        col(start_col) <= add_micros("latest", margin_us)
    )
    return skew_join(df, bounds, STEP_KEY).filter(is_near).drop("earliest", "latest")


def _upsert_aggregates(
    table: KeyedTable,
    updates: DataFrame,
    stored: DataFrame,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge a batch's aggregates with the table's `stored` rows, upsert the updated keys and return all merged rows."""
    merged = materialize(
        union_all([updates.withColumn("is_news", lit(True)), stored])
        .groupBy(*table.keys)
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in {**agg_funcs, "is_news": bool_or}.items()
            )
        )
    )
    table.upsert(merged.filter("is_news"))
    return merged.drop("is_news")


def get_distinct_statuses_table(store: Warehouse) -> Table:
    """Return the output table of `deduplicate_statuses`."""
    schema = f"event_id string, entry_id bigint, {EVENT_FORMATS[STATUS].schema}, event_time timestamp"
    return store.table("distinct_statuses", schema, lookup_by="event_id")


def deduplicate_statuses(
    status_entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the first entry per status event, however late duplicates arrive. The output table serves as the state."""

    def process_batch(store: Warehouse, events: DataFrame) -> None:
        deduped = deduplicate_events(events, *EVENT_FORMATS[STATUS].names, "event_time")
        get_distinct_statuses_table(store).append_absent(deduped, ["event_id"])

    return runner.start(
        store,
        "status_dedup",
        process_batch,
        every,
        events=decode_events(status_entries, STATUS),
    )


def get_log_progress_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `track_log_progress`."""
    schema = f"""
        {_STEP_SCHEMA}, container_name string, lines bigint, bytes bigint, last_line_at timestamp,
        eos_seen boolean, flushed_at timestamp"""
    return store.keyed_table("log_progress", schema, activity.CONTAINER)


def track_log_progress(
    log_entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each container's log volume, including duplicates, and whether its log has ended."""

    def process_batch(store: Warehouse, changed: DataFrame) -> None:
        get_log_progress_table(store).upsert(changed)

    progress = activity.summarize_log_progress(decode_events(log_entries, LOGS))
    return runner.start(
        store, "log_progress", process_batch, every, "update", changed=progress
    )


def get_status_counts_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `count_statuses`."""
    schema = """
        window_start timestamp, source string, job_type string, status string,
        events bigint, nonzero_exits bigint"""
    return store.keyed_table("status_counts", schema, activity.STATUS_COUNT_KEY)


def count_statuses(
    status_entries: DataFrame, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of distinct reports by runtime, step type and status."""

    def process_batch(store: Warehouse, new_reports: DataFrame) -> None:
        table = get_status_counts_table(store)
        counts = activity.count_statuses_by_hour(new_reports)
        _upsert_aggregates(
            table, counts, table.lookup(counts), events=F.sum, nonzero_exits=F.sum
        )

    events = decode_events(status_entries, STATUS)
    deduped = filter_reports(
        first_arrivals(
            events, "source", "job_type", "status", "exit_code", "event_time"
        )
    )
    return _start_deduplicated_query(
        store, "status_counts", process_batch, every, deduped
    )


def get_error_bursts_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `alert_on_error_bursts`."""
    return store.keyed_table(
        "error_bursts", _SEVERITY_COUNTS_SCHEMA, activity.BURST_KEY
    )


def alert_on_error_bursts(
    log_entries: DataFrame,
    store: Warehouse,
    min_errors: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each job and ten-minute window with at least `min_errors` distinct error lines."""

    def process_batch(store: Warehouse, new_lines: DataFrame) -> None:
        table = store.keyed_table(
            "monitors/severity_counts", _SEVERITY_COUNTS_SCHEMA, activity.BURST_KEY
        )
        counts = activity.count_severities_by_window(new_lines)
        totals = _upsert_aggregates(
            table,
            counts,
            table.lookup(counts),
            lines=F.sum,
            errors=F.sum,
            warnings=F.sum,
        )
        get_error_bursts_table(store).upsert(totals.filter(col("errors") >= min_errors))

    severity_col = severity(col("line")).alias("severity")
    deduped = lines(
        first_arrivals(
            decode_events(log_entries, LOGS),
            "job_id",
            "eos",
            "event_time",
            severity_col,
        )
    )
    return _start_deduplicated_query(
        store, "error_bursts", process_batch, every, deduped
    )


def get_log_sessions_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `track_log_sessions`."""
    schema = f"{_STEP_SCHEMA}, first_at timestamp, last_at timestamp, lines bigint"
    return store.keyed_table("log_sessions", schema, [*STEP_KEY, "first_at"])


def track_log_sessions(
    log_entries: DataFrame,
    store: Warehouse,
    gap_seconds: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each step's distinct log lines. A late line may merge two stored sessions."""

    def process_batch(store: Warehouse, new_lines: DataFrame) -> None:
        sessions = get_log_sessions_table(store)
        stored = _filter_near_new_events(
            sessions.lookup(new_lines, STEP_KEY),
            new_lines,
            "first_at",
            "last_at",
            gap_seconds,
        )
        spans = union_all([activity.compute_line_spans(new_lines, gap_seconds), stored])
        sessions.revise(stored, activity.merge_sessions(spans, gap_seconds))

    deduped = lines(
        first_arrivals(decode_events(log_entries, LOGS), *STEP_KEY, "eos", "event_time")
    )
    return _start_deduplicated_query(
        store, "log_sessions", process_batch, every, deduped
    )


def get_drain_times_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `track_drain_times`."""
    schema = f"entry_id bigint, {_STEP_SCHEMA}, status string, ended_at timestamp, eos_entry_id bigint, drain_us bigint"
    return store.keyed_table("drain_times", schema, [*STEP_KEY, "entry_id"])


def track_drain_times(
    status_entries: DataFrame,
    log_entries: DataFrame,
    store: Warehouse,
    within_seconds: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Match each distinct terminal report to an end-of-log marker within `within_seconds`, in either arrival order."""

    def process_batch(store: Warehouse, new_events: DataFrame) -> None:
        drain_times = get_drain_times_table(store)
        schema = f"entry_id bigint, {_STEP_SCHEMA}, event_time timestamp"
        markers = store.table("monitors/log_closings", schema, lookup_by="job_id")
        terminal_reports = filter_terminal_reports(new_events)
        new_markers = new_events.filter("eos")
        affected = _filter_near_new_events(
            drain_times.lookup(new_markers, STEP_KEY),
            new_events,
            "ended_at",
            "ended_at",
            within_seconds,
        )
        to_match = union_all(
            [terminal_reports.withColumnRenamed("event_time", "ended_at"), affected]
        )
        stored_markers = _filter_near_new_events(
            markers.lookup(new_events, STEP_KEY),
            new_events,
            "event_time",
            "event_time",
            2 * within_seconds,
        )
        candidates = union_all([new_markers, stored_markers])
        drain_times.upsert(
            activity.compute_log_drain_times(to_match, candidates, within_seconds)
        )
        markers.append(new_markers)

    entries = {STATUS: status_entries, LOGS: log_entries}
    events = union_streams(
        lambda event_type: decode_events(entries[event_type], event_type), entries
    )
    # All event ids take part in deduplication, but only terminal events and end-of-log markers need details in state.
    end_details = when(
        is_terminal(col("status")) | col("eos"),
        struct(*STEP_KEY, "status", "eos", "event_time"),
    )
    deduped = first_arrivals(
        events, end_details.alias("end"), within=["event_type"]
    ).filter(col("end").isNotNull())
    return _start_deduplicated_query(
        store,
        "drain_times",
        process_batch,
        every,
        deduped.select("event_type", "entry_id", "end.*"),
    )


def get_silence_alerts_table(store: Warehouse) -> KeyedTable:
    """Return the output table of `alert_on_silence`."""
    schema = f"{_STEP_SCHEMA}, silent_from timestamp, silent_until timestamp, ongoing boolean"
    return store.keyed_table("silence_alerts", schema, [*STEP_KEY, "silent_from"])


def alert_on_silence(
    status_entries: DataFrame,
    log_entries: DataFrame,
    store: Warehouse,
    now: datetime | None = None,
    max_gap_seconds: int = 300,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each gap in a running step's logs, retracting alerts invalidated by late data.

    A step that has not ended is treated as running until `now`, which defaults to each batch's processing time.
    """

    def process_batch(store: Warehouse, statuses: DataFrame, logs: DataFrame) -> None:
        alerts = get_silence_alerts_table(store)
        lifetimes = store.keyed_table(
            "monitors/step_lives", _STEP_LIFETIMES_SCHEMA, STEP_KEY
        )
        spans = store.keyed_table(
            "monitors/line_spans", _LINE_SPANS_SCHEMA, [*STEP_KEY, "period"]
        )
        open_steps = store.table(
            "monitors/open_steps", f"{_STEP_SCHEMA}, event_time timestamp"
        )
        as_of = now or datetime.now(UTC)
        # A step's results can change only from its earliest new event or, if it is still open, from its last check.
        updates = union_all(
            df.select(*STEP_KEY, "event_time")
            for df in (statuses, logs, open_steps.read())
        )
        affected = materialize(
            updates.groupBy(*STEP_KEY).agg(
                least(F.min("event_time"), lit(as_of)).alias("since")
            )
        )
        steps = _upsert_aggregates(
            lifetimes,
            step_spans(statuses),
            lifetimes.lookup(affected),
            started_at=F.min,
            ended_at=F.min,
        )

        stored = skew_join(spans.lookup(affected, STEP_KEY), affected, STEP_KEY)
        is_recent = col("period") > add_micros("since", -max_gap_seconds * SECOND)
        new_spans = activity.compute_line_spans(logs, max_gap_seconds)
        recent_spans = _upsert_aggregates(
            spans, new_spans, stored.filter(is_recent), first_at=F.min, last_at=F.max
        )
        prior_activity = (
            stored.filter(~is_recent)
            .groupBy(*STEP_KEY)
            .agg(F.max("last_at").alias("last_at"))
        )

        def filter_affected_gaps(gaps: DataFrame) -> DataFrame:
            return (
                skew_join(gaps, affected, STEP_KEY)
                .filter("silent_until >= since")
                .drop("since")
            )

        current_gaps = activity.find_log_gaps(
            steps, union_all([recent_spans, prior_activity]), as_of, max_gap_seconds
        )
        alerts.revise(
            filter_affected_gaps(alerts.lookup(affected, STEP_KEY)),
            filter_affected_gaps(current_gaps),
        )
        still_open = steps.filter("started_at IS NOT NULL AND ended_at IS NULL")
        open_steps.replace(still_open.withColumn("event_time", lit(as_of)))

    statuses = decode_events(status_entries, STATUS).select(
        *STEP_KEY, "entry_id", "status", "exit_code", "event_time"
    )
    logs = lines(decode_events(log_entries, LOGS)).select(*STEP_KEY, "event_time")
    return runner.start(
        store, "silence_alerts", process_batch, every, statuses=statuses, logs=logs
    )
