"""Log stream queries: indexing, flush markers, retention, search and text analytics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from jobtrail.analytics import logs, traffic
from jobtrail.functions.text import severity
from jobtrail.functions.times import format_time_of_day
from jobtrail.jobs import delivery, loading, maintenance
from jobtrail.model import LOGS, STATUS, WORKFLOW
from jobtrail.operators import flushing, recovery, search
from jobtrail.operators.events import lines
from jobtrail.plans.moments import NOW, OUTAGE, RETENTION_RUN
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, union_all
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import consumers
from jobtrail.streaming.runner import await_queries

WATCHED_PHRASES = ("cache miss", "timeout", "scratch space gone", "größe der maske")


def log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the log stream into a typed archive, including end-of-log markers. Invalid entries are quarantined."""
    store = Warehouse.temporary(spark)
    loading.archive_events(store, Telemetry(spark, folder).entries(LOGS), LOGS)
    return loading.event_archive(store, LOGS).read()


def log_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the entire log stream and return the log index."""
    store = Warehouse.temporary(spark)
    await_queries(
        consumers.consume_logs(Telemetry(spark, folder).entry_stream(LOGS), store)
    )
    return store.log_index.read()


def timed_log_flush(spark: SparkSession, folder: str) -> DataFrame:
    """Report the batch flushes to the log index, each triggered at 200 events or after 2 seconds."""
    store = Warehouse.temporary(spark)
    await_queries(
        consumers.consume_logs_in_batches(
            Telemetry(spark, folder).entry_stream(LOGS), store
        )
    )
    return consumers.get_flush_reports_table(store).read()


def log_outage_recovery(
    spark: SparkSession,
    folder: str,
    outage: tuple[datetime, datetime] = OUTAGE,
    now: datetime = NOW,
) -> DataFrame:
    """Simulate a log index outage and report each step's pending count and its state before and after recovery."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    await_queries(
        consumers.consume_logs_fault_tolerant(
            data.entry_stream(LOGS),
            store,
            delivery.make_log_handler_with_outage(*outage),
        )
    )

    def take_snapshot(phase: str) -> list[DataFrame]:
        maintenance.record_metrics(store, f"{phase} recovery")
        return [
            store.log_index.read().select(
                *STEP_KEY, lit(f"lines_{phase}").alias("fact")
            ),
            store.flush_markers.read().select(
                *STEP_KEY, lit(f"marked_{phase}").alias("fact")
            ),
        ]

    snapshot_before = take_snapshot("before")
    pending = recovery.update_idle_times(store.pending(LOGS).read(), now)
    recovered = delivery.reclaim(
        store, data.entries(LOGS), pending, LOGS, now, recovery.IGNORE_IDLE_TIME_POLICY
    )
    facts = union_all(
        [
            *snapshot_before,
            recovered.select(*STEP_KEY, lit("pending").alias("fact")),
            *take_snapshot("after"),
        ]
    )
    return facts.groupBy(*STEP_KEY).agg(
        *(
            count_if(col("fact") == name).alias(name)
            for name in ("pending", "lines_before", "lines_after")
        ),
        *(
            bool_or(col("fact") == name).alias(name)
            for name in ("marked_before", "marked_after")
        ),
    )


def flush_markers(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return each step's flush marker and its state: live, expired or cleared on completion."""
    data = Telemetry(spark, folder)
    store = Warehouse.temporary(spark)
    return maintenance.rebuild_flush_markers(
        store, data.log_closings(), data.events(WORKFLOW), now
    )


def flush_gate(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Check whether cleanup would have to wait for each step's log to flush as of `now`."""
    data = Telemetry(spark, folder)
    return flushing.check_cleanup_readiness_from_events(
        data.events(STATUS), data.log_closings(), now
    )


def log_retention(
    spark: SparkSession, folder: str, now: datetime = RETENTION_RUN
) -> DataFrame:
    """Apply retention to the log index and report the retained and deleted lines per day."""
    store = Warehouse.temporary(spark)
    store.log_index.add(materialize(Telemetry(spark, folder).events(LOGS)))
    return maintenance.expire_logs(store, now)


def log_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's severity, parsed from its text, and its formatted time of day."""
    return lines(Telemetry(spark, folder).events(LOGS)).select(
        "entry_id",
        *STEP_KEY,
        severity(col("line")).alias("severity"),
        format_time_of_day("event_time").alias("display_time"),
    )


def log_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return a positional inverted index of the distinct log lines."""
    store = Warehouse.temporary(spark)
    maintenance.build_term_index(store, Telemetry(spark, folder).events(LOGS))
    return maintenance.term_index(store).read()


def log_phrase_search(
    spark: SparkSession, folder: str, phrases: Sequence[str] = WATCHED_PHRASES
) -> DataFrame:
    """Find distinct lines containing any of the phrases in a single scan of all jobs' logs."""
    return search.scan_for_phrases(Telemetry(spark, folder).events(LOGS), phrases)


def indexed_phrase_search(
    spark: SparkSession,
    folder: str,
    phrases: Sequence[str] = WATCHED_PHRASES,
    store: Warehouse | None = None,
) -> DataFrame:
    """Find distinct lines containing any of the phrases using the term index in `store`, or a new index if omitted."""
    postings = (
        maintenance.term_index(store).read() if store else log_term_index(spark, folder)
    )
    return search.search_index(postings, phrases)


def failure_log_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 20 log lines of each failed step."""
    data = Telemetry(spark, folder)
    return logs.get_failure_log_tails(data.events(STATUS), data.events(LOGS))


def traceback_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each stack trace from the logs, with its depth and final exception."""
    return logs.extract_tracebacks(Telemetry(spark, folder).events(LOGS))


def log_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return message pattern frequencies per step type, with numbers, ids and paths masked."""
    return logs.summarize_message_patterns(Telemetry(spark, folder).events(LOGS))


def log_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each step's log as complete, missing, still open or continuing past its end-of-log marker."""
    data = Telemetry(spark, folder)
    return logs.check_log_completeness(data.events(STATUS), data.events(LOGS))


def approx_active_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct job and message counts in the logs per day, per month and overall."""
    return traffic.summarize_log_activity(Telemetry(spark, folder).events(LOGS))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return log terms with a frequency of roughly 0.5% or more, with approximate counts."""
    return traffic.find_frequent_terms(Telemetry(spark, folder).events(LOGS))
