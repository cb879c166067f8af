"""Verify that streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import inspect
import time
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from itertools import batched, count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from jobtrail import Telemetry, Warehouse
from jobtrail.cli import discover_queries
from jobtrail.model import STATUS
from jobtrail.sources.tables import Table
from jobtrail.streaming import monitors
from jobtrail.streaming.consumers import consume_statuses
from jobtrail.streaming.runner import await_queries
from tests.landing import LandingZone
from tests.support import assert_matches_sql, rows
from tests.tangle import generate_fuzzed_tables

STREAMING_QUERIES = [
    "docker_event_forwarder",
    "k8s_event_forwarder",
    "docker_log_forwarder",
    "k8s_log_forwarder",
    "runtime_to_status_table",
    "runtime_to_workflow_outcome",
    "runtime_to_subscribers",
    "submit_and_schedule",
    "runtime_to_log_index",
    "status_consumer",
    "log_consumer",
    "workflow_orchestrator",
    "live_event_dispatch",
    "resume_after_offsets",
    "status_dedup_stream",
    "eos_progress_stream",
    "status_counts_stream",
    "log_error_bursts_stream",
    "log_sessions_stream",
    "terminal_eos_join_stream",
    "silent_step_alerts_stream",
]
PRELOADED_TABLES = ("pending_entries", "schedule_responses", "api_calls")


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and return a future for each one's final row count.

    Input lands in three batches, with different split points per table, and the query runs after each batch.
    In the second run, one write commits and all later writes fail, simulating a killed job.
    """
    current_store = ContextVar("store")
    crash_write_counters = {}
    original_publish = Table._publish

    def publish_with_crash(table, *args, **kwargs):
        write_counter = next(
            (
                counter
                for root, counter in crash_write_counters.copy().items()
                if table.path.startswith(root)
            ),
            None,
        )
        if write_counter is None or next(write_counter) == 0:
            original_publish(table, *args, **kwargs)
        if write_counter is not None:
            raise OSError("made-up crash")

    def run_with_restart(name, folder):
        query = discover_queries()[name]
        tables = generate_fuzzed_tables(seed=2)
        rng = Random(name)
        partial_run_kwargs = (
            {"complete": False}
            if "complete" in inspect.signature(query).parameters
            else {}
        )
        landing = LandingZone(spark, folder / "telemetry")
        store = Warehouse(spark, str(folder / "warehouse"))
        current_store.set(store)
        landing.land(**{table: tables.pop(table) for table in PRELOADED_TABLES})
        split_points = {
            table: [0, *sorted(rng.sample(range(1, len(records)), 2)), None]
            for table, records in tables.items()
        }

        def land_batch(index):
            landing.land(
                **{
                    table: records[slice(*split_points[table][index : index + 2])]
                    for table, records in tables.items()
                }
            )

        land_batch(0)
        query(spark, landing.path, **partial_run_kwargs)
        land_batch(1)
        crash_write_counters[store.root] = count()
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            query(spark, landing.path, **partial_run_kwargs)
        del crash_write_counters[store.root]
        land_batch(2)
        return assert_matches_sql(query(spark, landing.path), name, landing.path)

    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if "interrupted" in test.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Warehouse, "temporary", lambda spark: current_store.get())
        patch.setattr(Table, "_publish", publish_with_crash)
        return {
            name: pool.submit(
                run_with_restart, name, tmp_path_factory.mktemp("restart")
            )
            for name in selected
        }


def test_micro_batches_with_compaction_match_reference_sql(
    spark, landing, store, monkeypatch
):
    monkeypatch.setattr("jobtrail.sources.tables.COMMITS_PER_COMPACTION", 3)
    for entries in batched(generate_fuzzed_tables()["status_stream"], 80):
        landing.land(status_stream=entries)
        # Keep modification times distinct, since they determine the order in which files are read.
        time.sleep(0.02)
    status_stream = Telemetry(spark, landing.path, files_per_batch=1).entry_stream(
        STATUS
    )
    await_queries(
        consume_statuses(status_stream, store),
        monitors.count_statuses(status_stream, store),
    )
    assert store.job_status.retired_folders()
    assert_matches_sql(store.job_status.read(), "status_consumer", landing.path)
    assert_matches_sql(
        monitors.get_status_counts_table(store).read(),
        "status_counts_stream",
        landing.path,
    )
    published_seqs = [
        seq for _, seq in rows(store.stream(STATUS).read(), "entry_id", "seq")
    ]
    assert published_seqs == sorted(set(published_seqs))
