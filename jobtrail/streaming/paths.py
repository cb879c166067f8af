"""End-to-end pipelines from raw runtime feeds to warehouse tables. Each call processes all newly available data."""

from jobtrail.concurrency import map_concurrently
from jobtrail.jobs import workflows
from jobtrail.model import LOGS, STATUS
from jobtrail.sources.payloads import decode_log_end_markers
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming.consumers import consume_logs, consume_statuses, orchestrate
from jobtrail.streaming.forwarders import forward_logs, forward_statuses
from jobtrail.streaming.runner import await_queries


def run_status_path(telemetry: Telemetry, store: Warehouse, *environments: str) -> None:
    """Forward runtime feeds to the status stream, then update job_status and publish confirmations to that stream."""
    await_queries(forward_statuses(telemetry, store, *environments))
    await_queries(consume_statuses(store.stream(STATUS).entry_stream(), store))


def run_log_path(telemetry: Telemetry, store: Warehouse, *environments: str) -> None:
    """Forward container output to the log stream, then update the log index and the flush markers."""
    await_queries(forward_logs(telemetry, store, *environments))
    await_queries(consume_logs(store.stream(LOGS).entry_stream(), store))


def run_workflow_path(
    telemetry: Telemetry, store: Warehouse, *environments: str
) -> None:
    """Run the status pipeline while applying submissions and statuses to job_workflow, its history and the outbox."""
    await_queries(forward_statuses(telemetry, store, *environments))
    entries = store.stream(STATUS).entry_stream()
    await_queries(
        consume_statuses(entries, store), orchestrate(telemetry, entries, store)
    )


def run_all_paths(telemetry: Telemetry, store: Warehouse, *environments: str) -> None:
    """Run the workflow and log pipelines concurrently."""
    map_concurrently(
        store.spark,
        lambda run: run(telemetry, store, *environments),
        (run_workflow_path, run_log_path),
    )


def replay_cleanup_checks(store: Warehouse) -> None:
    """Complete runs in cleanup as if their checks had run on schedule, using arrival times from the stored streams."""
    workflows.complete(
        store,
        store.stream(STATUS).events(),
        decode_log_end_markers(store.stream(LOGS).read()),
    )
