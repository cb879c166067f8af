"""The end-to-end control loop: ingest container reports, advance runs and send requests to start containers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobtrail.jobs import workflows
from jobtrail.model import LOGS, STATUS
from jobtrail.operators.flushing import CleanupPolicy
from jobtrail.scratch import scratch_scope
from jobtrail.sources.tables import Table
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner
from jobtrail.streaming.consumers import consume_logs, consume_statuses, orchestrate
from jobtrail.streaming.forwarders import forward_logs, forward_statuses
from jobtrail.streaming.waiting import release_overdue, advance_deadline

# Executes a batch of outbox requests, for example by posting them from `foreachPartition`. Its responses
# and the reports of the containers it starts arrive through the telemetry folder. An interrupted batch
# is redelivered, so requests for a step must be handled idempotently.
ControlPlane = Callable[[DataFrame], None]


def get_sent_requests_table(store: Warehouse) -> Table:
    """Return the table of outbox rows that the control plane has accepted."""
    return store.table("sent_requests", "job_id string, step string, action string")


def send_requests(
    store: Warehouse, control_plane: ControlPlane, every: str | None = None
) -> StreamingQuery:
    """Send new outbox rows to the control plane."""

    def process_batch(store: Warehouse, requests: DataFrame) -> None:
        control_plane(requests)
        get_sent_requests_table(store).append(requests)

    return runner.start(
        store, "request_sender", process_batch, every, requests=store.outbox.stream()
    )


def check_cleanups(
    store: Warehouse,
    now: datetime | None = None,
    policy: CleanupPolicy = CleanupPolicy(),
) -> None:
    """Complete the runs in cleanup that are ready as of `now`, which defaults to the wall-clock time."""
    with scratch_scope():
        workflows.complete_ready_runs(store, now or datetime.now(UTC), policy)


def _read_rate_stream(store: Warehouse) -> DataFrame:
    return store.spark.readStream.format("rate").option("numPartitions", 1).load()


def start_cleanup_timer(
    store: Warehouse, policy: CleanupPolicy = CleanupPolicy()
) -> StreamingQuery:
    """Check the runs in cleanup on a wall-clock timer, even when no events arrive.

    Other jobs modify the state a check reads, so an interrupted check is not replayed under its batch
    label. The next check writes whatever is missing, and may republish a final event with the same ID.
    """

    def process_batch(_: Warehouse, ticks: DataFrame) -> None:
        check_cleanups(store, policy=policy)

    return runner.start(
        store,
        "cleanup_timer",
        process_batch,
        f"{policy.retry_seconds} seconds",
        ticks=_read_rate_stream(store),
    )


def start_release_timer(
    telemetry: Telemetry, store: Warehouse, every: str = "2 seconds"
) -> StreamingQuery:
    """Release overdue rows buffered by the status forwarder on a wall-clock timer, even when its feeds are idle."""

    def process_batch(_: Warehouse, ticks: DataFrame) -> None:
        release_overdue(store, telemetry.patience_seconds)

    return runner.start(
        store, "release_timer", process_batch, every, ticks=_read_rate_stream(store)
    )


@dataclass(frozen=True)
class ControlLoop:
    """Runs the forwarders, consumers, orchestrator, cleanup and request sender against one warehouse."""

    telemetry: Telemetry
    store: Warehouse
    control_plane: ControlPlane
    environments: Sequence[str]
    cleanup: CleanupPolicy = CleanupPolicy()

    def start(self, every: str = "2 seconds") -> list[StreamingQuery]:
        """Start all queries concurrently. They run until stopped; see `runner.await_queries`."""
        return [
            *self._forward(every),
            *self._consume(every),
            start_release_timer(self.telemetry, self.store, every),
            start_cleanup_timer(self.store, self.cleanup),
            send_requests(self.store, self.control_plane, every),
        ]

    def run_until_idle(self, now: datetime | None = None) -> None:
        """Run the stages sequentially until a cycle has no requests to send. Shares its checkpoints with `start`.

        Each cycle assumes the feeds are complete. Cleanup uses wall-clock time unless `now` is given.
        """
        while True:
            advance_deadline(self.store)
            runner.await_queries(*self._forward())
            runner.await_queries(*self._consume())
            check_cleanups(self.store, now, self.cleanup)
            sender_query = send_requests(self.store, self.control_plane)
            runner.await_queries(sender_query)
            if not any(
                progress.numInputRows for progress in sender_query.recentProgress
            ):
                return

    def _forward(self, every: str | None = None) -> list[StreamingQuery]:
        return [
            forward(self.telemetry, self.store, *self.environments, every=every)
            for forward in (forward_statuses, forward_logs)
        ]

    def _consume(self, every: str | None = None) -> list[StreamingQuery]:
        statuses, logs = (
            self.store.stream(event_type).entry_stream()
            for event_type in (STATUS, LOGS)
        )
        return [
            consume_statuses(statuses, self.store, every),
            consume_logs(logs, self.store, every),
            orchestrate(self.telemetry, statuses, self.store, every),
        ]
