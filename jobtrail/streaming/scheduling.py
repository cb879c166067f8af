"""Schedule submissions on a control plane that responds synchronously.

When responses arrive through a table instead, the orchestrator and `control.send_requests` handle scheduling.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jobtrail.jobs import workflows
from jobtrail.operators.outbox import START
from jobtrail.skew.keyed import first_per_key, semi_join
from jobtrail.sources.tables import Table
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

REQUEST_KEY = ["job_id", "step"]

# Starts the steps for the given outbox rows and returns at most one row of job_id, step, compute_status and
# error per request. If it fails, it is retried with the same rows.
StepStarter = Callable[[DataFrame], DataFrame]


def make_replay_control_plane(responses: DataFrame) -> StepStarter:
    """Create a control plane that replays the recorded response to each step's first attempt."""
    return lambda requests: first_per_key(
        semi_join(responses, requests, REQUEST_KEY), REQUEST_KEY, "attempt"
    )


def get_step_responses_table(store: Warehouse) -> Table:
    """Return the table of sent start requests and their control plane responses."""
    schema = "job_id string, step string, endpoint string, compute_status string, error string"
    return store.table("step_answers", schema, lookup_by="job_id")


def accept_submissions(telemetry: Telemetry, store: Warehouse) -> StreamingQuery:
    """Start a run for each new valid submission, and write the request for its first step to the outbox."""
    return runner.start(
        store,
        "submissions",
        workflows.submit,
        requests=telemetry.stream("workflow_requests"),
    )


def start_steps(store: Warehouse, control_plane: StepStarter) -> StreamingQuery:
    """Send new start requests, store the responses, and advance runs whose step has already finished.

    A run's next request is created only after the previous response, which preserves request order per job.
    """

    def process_batch(store: Warehouse, requests: DataFrame) -> None:
        if not get_step_responses_table(store).has_batch():
            responses = control_plane(requests).select(
                *REQUEST_KEY, "compute_status", "error"
            )
            get_step_responses_table(store).append(
                requests.join(responses, REQUEST_KEY, "left")
            )
        stored_responses = get_step_responses_table(replace(store, batch=None)).lookup(
            requests, REQUEST_KEY
        )
        workflows.apply_answers(store, stored_responses.withColumn("attempt", lit(1)))

    return runner.start(
        store,
        "step_starter",
        process_batch,
        requests=store.outbox.stream().filter(col("action") == START),
    )


def submit_and_schedule(
    telemetry: Telemetry, store: Warehouse, control_plane: StepStarter
) -> None:
    """Accept new submissions, then start steps until every run is waiting for a container or has reached cleanup."""
    runner.await_queries(accept_submissions(telemetry, store))
    outbox_version = None
    while outbox_version != (outbox_version := store.outbox.version()):
        runner.await_queries(start_steps(store, control_plane))
