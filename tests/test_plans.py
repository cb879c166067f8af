"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from jobtrail.cli import discover_queries
from jobtrail.model import EVENT_TYPES, LOGS, STATUS, WORKFLOW
from jobtrail.operators.subscriptions import distinct_live_events
from jobtrail.plans import logs, runtimes, streams
from jobtrail.skew import intervals, keyed
from jobtrail.streaming import runner
from tests.landing import make_entry
from tests.support import get_physical_plan, rows, get_sample_folder


@pytest.mark.parametrize(
    "name",
    [
        "container_drift",
        "k8s_exit_codes",
        "log_phrase_search",
        "flush_gate",
        "status_history",
        "stuck_workflows",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, name):
    plan = get_physical_plan(
        discover_queries()[name](spark, get_sample_folder("sf0.001"))
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_filters_on_decoded_fields_do_not_reparse_payloads(spark):
    errors = logs.log_severity(spark, get_sample_folder("sf0.001")).filter(
        "severity = 'error' AND job_type = 'copy'"
    )
    assert get_physical_plan(errors).count("from_json(") == 1


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(
        logs.log_message_patterns(spark, get_sample_folder("sf0.001"))
    )
    assert "row_number(), 1, Partial" in plan


def test_many_subscribers_and_duplicates_do_not_cause_join_explosion(
    spark, monkeypatch
):
    num_rows, join_counts = 1000, []
    subscriptions = spark.range(num_rows).selectExpr(
        "id AS call_id",
        "'job' AS job_id",
        f"'{STATUS}' AS endpoint",
        "timestamp_seconds(2 * id) AS opened_at",
        "CAST(NULL AS timestamp) AS closed_at",
    )
    duplicates = spark.range(num_rows).selectExpr(
        "id AS entry_id",
        "'job' AS job_id",
        f"'{STATUS}' AS event_type",
        "'resent' AS event_id",
        "timestamp_seconds(2 * id + 1) AS added_at",
    )

    def spy_skew_join(*args):
        join_counts.append((joined := keyed.skew_join(*args)).count())
        return joined

    monkeypatch.setattr(intervals, "skew_join", spy_skew_join)
    assert rows(
        distinct_live_events(subscriptions, duplicates), "call_id", "entry_id"
    ) == [(n, n) for n in range(num_rows)]
    assert max(join_counts) <= 2 * num_rows


@pytest.mark.parametrize("mode", ["append", "update"])
def test_micro_batches_are_processed_with_adaptive_execution(tangle, store, mode):
    entries = tangle.data.entry_stream(STATUS)
    plans = []

    def process(store, batch):
        plans.append(get_physical_plan(batch.distinct()))

    batch = entries.groupBy("shard").count() if mode == "update" else entries
    runner.await_queries(
        runner.start(store, "probe", process, output_mode=mode, batch=batch)
    )
    assert [plan.splitlines()[1].split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_micro_batch_is_read_from_files_with_column_pruning(tangle, store):
    plans = []

    def process(store, statuses, lines):
        plans.append(get_physical_plan(statuses.select("entry_id")))

    sources = {
        "statuses": tangle.data.entry_stream(STATUS),
        "lines": tangle.data.entry_stream(LOGS),
    }
    runner.await_queries(runner.start(store, "probe", process, **sources))
    (plan,) = plans
    assert "InMemoryTableScan" not in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<statuses:struct<entry_id:bigint>>"
    ]


def test_reading_one_micro_batch_source_does_not_scan_others(landing, store):
    counts_by_source = {}

    def process(store, **batch):
        for source, entries in batch.items():
            row_count = len(entries.collect())
            scan = entries._jdf.queryExecution().executedPlan().collectLeaves().head()
            counts_by_source[source] = (
                row_count,
                scan.metrics().apply("numOutputRows").value(),
            )

    landing.land(
        status_stream=[make_entry(1, None), make_entry(1, None), {}],
        log_stream=[make_entry(n, None) for n in range(50)],
    )
    sources = {
        event_type: landing.data.entry_stream(event_type) for event_type in EVENT_TYPES
    }
    runner.await_queries(runner.start(store, "probe", process, **sources))
    assert counts_by_source == {STATUS: (3, 3), LOGS: (50, 50), WORKFLOW: (0, 0)}
    assert store.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    folder = get_sample_folder("sf0.001")
    assert "EqualTo(namespace,default)" in get_physical_plan(
        runtimes.k8s_job_statuses(spark, folder)
    )
    assert "data:string" not in get_physical_plan(
        streams.shard_high_water(spark, folder)
    )
    assert "In(term," in get_physical_plan(logs.indexed_phrase_search(spark, folder))
