"""Workflow run lifecycle in the warehouse: submission, state transitions, cleanup, and event history."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtrail.concurrency import run_concurrently
from jobtrail.functions.steps import implied_status, status_columns
from jobtrail.model import CLEANUP, COMPLETED, JOB_TYPES, STARTED, SUCCEEDED, WORKFLOW
from jobtrail.operators import flushing, orchestration, outbox
from jobtrail.operators.events import deduplicate_events
from jobtrail.operators.flushing import CleanupPolicy
from jobtrail.operators.orchestration import ends_immediately
from jobtrail.operators.requests import initialize_workflows, parse_requests
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import anti_join, zero_if_null, skew_join, union_all
from jobtrail.skew.ordered import numbered
from jobtrail.sources.payloads import EVENT_FORMATS
from jobtrail.sources.schemas import TABLE_SCHEMAS
from jobtrail.sources.tables import Table
from jobtrail.sources.warehouse import Warehouse


def rejected_requests(store: Warehouse) -> Table:
    """Return the table of submissions with an invalid body and the fields that failed validation."""
    schema = "request_id bigint, received_at timestamp, job_id string, body string, bad_fields string"
    return store.table("rejected_requests", schema)


def _early_reports(store: Warehouse) -> Table:
    """Return the table of terminal reports that arrived before their run existed. Read only when the run starts."""
    schema = "job_id string, job_type string, entry_id bigint, status string, added_at timestamp"
    return store.table("orchestrator/early_reports", schema, lookup_by="job_id")


def _cleanup_queue(store: Warehouse) -> Table:
    """Return the table of jobs that may be in cleanup, which lets the timer avoid scanning all runs."""
    return store.table("orchestrator/cleanup_queue", "job_id string")


def _quarantine_invalid_requests(store: Warehouse, parsed: DataFrame) -> None:
    rejected_requests(store).append_absent(
        parsed.filter(col("bad_fields") != ""), ["request_id"], rising="request_id"
    )


def _publish_workflow_events(store: Warehouse, events: DataFrame) -> None:
    """Publish workflow events that are not yet in the history table, then append them to it."""
    new_events = materialize(
        store.workflow_history.absent(events, ["job_id", "event_id"])
    )
    envelope = {"added_at": col("event_time"), "seq": col("pos"), "part": lit(0)}
    store.stream(WORKFLOW).publish(
        new_events.withColumns(envelope), order=["job_id", "pos"]
    )
    store.workflow_history.append(
        new_events.withColumn("entry_id", lit(None).cast("long"))
    )


def _enqueue_requests(store: Warehouse, requests: DataFrame) -> None:
    store.outbox.append_absent(requests, outbox.REQUEST_KEY, rising="submitted_at")


def request_steps(store: Warehouse, advanced_runs: DataFrame) -> None:
    """Idempotently enqueue a control plane start request for each step that the advanced runs entered."""
    _enqueue_requests(
        store, outbox.build_start_requests(orchestration.entered_steps(advanced_runs))
    )


def submit(store: Warehouse, requests: DataFrame) -> None:
    """Start a run for each job's first valid request and enqueue its first step. Existing runs are unchanged."""
    parsed = materialize(parse_requests(requests))
    new_runs = materialize(
        store.job_workflow.absent(initialize_workflows(parsed), ["job_id"])
    )
    first_steps = new_runs.withColumns(
        {"step": col("current_step"), "entered_at": col("created_at")}
    )
    run_concurrently(
        store.spark,
        lambda: _quarantine_invalid_requests(store, parsed),
        lambda: _enqueue_requests(store, outbox.build_start_requests(first_steps)),
        lambda: _publish_workflow_events(
            store, orchestration.build_current_state_events(new_runs, STARTED)
        ),
    )
    store.job_workflow.upsert(new_runs)


def _filter_in_progress(runs: DataFrame) -> DataFrame:
    return runs.filter(col("current_step").isin(*JOB_TYPES))


def _queue_for_cleanup(store: Warehouse, runs: DataFrame) -> None:
    _cleanup_queue(store).append(runs.filter(col("current_step") == CLEANUP))


def _commit_transitions(
    store: Warehouse, changed_runs: DataFrame, *other_writes: Callable[[], None]
) -> None:
    """Write new or advanced runs along with their requests, flush markers and events.

    The run rows are upserted last. If the job fails before then, a retry repeats the work and
    skips the requests and events already written. The reverse order could leave a run stuck in a
    step whose start request was never enqueued.
    """
    changed_runs = materialize(changed_runs)
    # A step without a container has no log to wait for.
    containerless_steps = (
        orchestration.entered_steps(changed_runs)
        .filter("instant")
        .withColumnRenamed("step", "job_type")
    )
    run_concurrently(
        store.spark,
        *other_writes,
        lambda: request_steps(store, changed_runs),
        lambda: store.flush_markers.upsert(
            flushing.build_flush_markers(containerless_steps, "entered_at")
        ),
        lambda: _publish_workflow_events(
            store, orchestration.build_transition_events(changed_runs)
        ),
        lambda: _queue_for_cleanup(store, changed_runs),
    )
    store.job_workflow.upsert(changed_runs)


def advance(
    store: Warehouse, requests: DataFrame, answers: DataFrame, endings: DataFrame
) -> None:
    """Start runs for new requests and advance every run affected by new responses or terminal reports.

    Responses and reports may arrive before their request. They are buffered and applied when the run starts.
    """
    response_history = store.table(
        "orchestrator/answers", TABLE_SCHEMAS["schedule_responses"], lookup_by="job_id"
    )
    affected_ids = union_all(
        df.select("job_id")
        for df in (requests, endings, answers.filter(ends_immediately()))
    )
    parsed, existing_runs = run_concurrently(
        store.spark,
        lambda: materialize(parse_requests(requests)),
        lambda: materialize(store.job_workflow.lookup(affected_ids)),
    )
    new_runs = anti_join(initialize_workflows(parsed), existing_runs, ["job_id"])
    accepted_ids = parsed.filter(col("bad_fields") == "").select("job_id")
    reports = endings.unionByName(
        _early_reports(store).lookup(
            anti_join(accepted_ids, existing_runs, ["job_id"]), ["job_id"]
        )
    )
    runs = new_runs.withColumn("is_new", lit(True)).unionByName(
        _filter_in_progress(existing_runs).withColumn("is_new", lit(False))
    )
    advanced_runs = orchestration.advance_workflows(
        runs,
        answers.unionByName(response_history.lookup(affected_ids, ["job_id"])),
        reports,
    )
    ids_with_run = accepted_ids.union(existing_runs.select("job_id")).distinct()
    _commit_transitions(
        store,
        advanced_runs.filter("is_new OR last_pos > first_pos"),
        lambda: _quarantine_invalid_requests(store, parsed),
        lambda: response_history.append(answers),
        lambda: _early_reports(store).append(
            anti_join(endings, ids_with_run, ["job_id"])
        ),
    )


def apply_answers(store: Warehouse, answers: DataFrame) -> None:
    """Advance runs whose current step the control plane rejected or finished without a container."""
    terminal_responses = answers.filter(ends_immediately())
    if not terminal_responses.isEmpty():
        runs = _filter_in_progress(store.job_workflow.lookup(terminal_responses))
        _commit_transitions(
            store,
            orchestration.advance_workflows(runs, terminal_responses).filter(
                "last_pos > first_pos"
            ),
        )


def backfill(
    store: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    status_events: DataFrame,
) -> DataFrame:
    """Rebuild the whole job_workflow table from all requests and reports, and return the advanced runs."""
    advanced_runs = materialize(
        orchestration.advance_workflows(
            initialize_workflows(parse_requests(requests)), responses, status_events
        )
    )
    _queue_for_cleanup(store, advanced_runs)
    store.job_workflow.replace(advanced_runs)
    return advanced_runs


def _get_runs_in_cleanup(store: Warehouse) -> DataFrame:
    queued_runs = store.job_workflow.lookup(_cleanup_queue(store).read())
    return materialize(queued_runs.filter(col("current_step") == CLEANUP))


def _finalize_runs(store: Warehouse, ready_runs: DataFrame) -> DataFrame:
    """Request container removal and mark runs completed. Requires `completed_at` and `workflow_status` columns."""
    completed_runs = materialize(ready_runs).withColumns(
        {
            "current_step": lit(COMPLETED),
            "status": col("workflow_status"),
            "updated_at": col("completed_at"),
            "last_pos": col("last_pos") + 1,
        }
    )
    if not completed_runs.isEmpty():
        markers = store.flush_markers
        run_concurrently(
            store.spark,
            lambda: _enqueue_requests(
                store, outbox.build_removal_requests(completed_runs)
            ),
            lambda: markers.upsert(
                markers.lookup(completed_runs, ["job_id"]), delete_if=lit(True)
            ),
            lambda: _publish_workflow_events(
                store,
                orchestration.build_current_state_events(completed_runs, SUCCEEDED),
            ),
        )
        store.job_workflow.upsert(completed_runs)
        _cleanup_queue(store).rewrite(
            lambda queued_jobs: anti_join(queued_jobs, completed_runs, ["job_id"])
        )
    return completed_runs


def complete(
    store: Warehouse,
    status_events: DataFrame,
    log_events: DataFrame,
    policy: CleanupPolicy = CleanupPolicy(),
) -> DataFrame:
    """Complete and return all runs in cleanup, using event arrival times to simulate on-schedule checks."""
    return _finalize_runs(
        store,
        flushing.compute_completions(
            _get_runs_in_cleanup(store), status_events, log_events, policy
        ),
    )


def complete_ready_runs(
    store: Warehouse, now: datetime, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Check the stored statuses and flush markers once, then complete and return the runs that are ready."""
    pending_runs = _get_runs_in_cleanup(store)
    statuses, markers = (
        table.lookup(pending_runs, ["job_id"])
        for table in (store.job_status, store.flush_markers)
    )
    return _finalize_runs(
        store, flushing.find_ready_runs(pending_runs, statuses, markers, now, policy)
    )


def force_complete_runs(store: Warehouse) -> DataFrame:
    """Complete and return all runs in cleanup using their stored statuses, without waiting for logs to flush."""
    pending_runs = _get_runs_in_cleanup(store)
    statuses = (
        store.job_status.lookup(pending_runs, ["job_id"])
        .groupBy("job_id")
        .agg(*status_columns())
    )
    completion_cols = {
        "completed_at": col("updated_at"),
        "workflow_status": implied_status(),
    }
    return _finalize_runs(
        store,
        pending_runs.join(statuses, "job_id", "left").withColumns(completion_cols),
    )


def record_history(store: Warehouse, workflow_events: DataFrame) -> None:
    """Append new workflow stream events to the history table, continuing each job's sequence numbers."""
    history = store.workflow_history
    deduplicated = deduplicate_events(
        workflow_events, *EVENT_FORMATS[WORKFLOW].names, "event_time"
    )
    new_events = materialize(history.absent(deduplicated, ["event_id"]))
    max_positions = (
        history.lookup(new_events, ["job_id"])
        .groupBy("job_id")
        .agg(F.max("pos").alias("recorded"))
    )
    numbered_events = skew_join(
        numbered(new_events, ["job_id"], ["entry_id"]),
        max_positions,
        ["job_id"],
        "left",
    )
    history.append(
        numbered_events.withColumns(
            {"pos": col("pos") + zero_if_null("recorded"), "submitted_at": lit(None)}
        )
    )
