"""Test reports against hand-computed results for a small synthetic job history.

Job 'a' succeeds. Job 'b' reads its output, starts as 'a' ends and runs out of memory. Job 'c' reads the output
of 'b', and its terminal status is masked by a newer status report. Job 'old' stalled the day before.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from jobtrail.cli import discover_queries
from jobtrail.functions.text import TRACEBACK_HEADER
from jobtrail.functions.times import SECOND
from jobtrail.model import ERRORED, NOT_STARTED, STARTED, SUCCEEDED
from tests.landing import (
    DOCKER_WORKER_LABELS,
    KUBERNETES_WORKER_LABELS,
    LandingZone,
    at,
    make_entry,
    log,
    make_status_payload,
    request,
)
from tests.support import rows

DAY = date(2026, 4, 30)


def transition(job_id, step, seconds, status="running", **extra_fields):
    state_fields = {
        "current_step": step,
        "current_step_status": STARTED,
        "workflow_status": status,
    }
    return {
        "job_id": job_id,
        "timestamp": at(seconds).isoformat(),
        **state_fields,
        **extra_fields,
    }


def docker_event(seq, action, name, seconds=0):
    return (
        seq,
        at(seconds),
        "container",
        action,
        name,
        {**DOCKER_WORKER_LABELS, "name": name, "exitCode": "0"},
    )


def make_sweep_row(seq, name, **state):
    return seq, at(0), "sweep", name, name, {"labels": DOCKER_WORKER_LABELS}, state


def pod(seq, uid, **state):
    owners = [{"kind": "Job", "name": "k"}]
    return (
        seq,
        at(0),
        "MODIFIED",
        "default",
        uid,
        uid,
        KUBERNETES_WORKER_LABELS,
        owners,
        "n1",
        [{"state": state}],
    )


STATUSES = [
    make_status_payload(NOT_STARTED, -5),
    make_status_payload(STARTED, 0),
    make_status_payload(SUCCEEDED, 900),
    make_status_payload(f"confirmed_{SUCCEEDED}", 900),
    make_status_payload(SUCCEEDED, 900),
    make_status_payload(STARTED, 900, job_id="b"),
    make_status_payload(ERRORED, 2700, job_id="b", exit_code=137),
    make_status_payload(STARTED, 60, job_id="c"),
    make_status_payload(ERRORED, 50, job_id="c"),
]
TRACEBACK_LINES = [
    TRACEBACK_HEADER,
    '  File "tool.py"',
    "    grow()",
    "MemoryError: 9 GB",
]
LOGS = [
    log("read 3 files", 1),
    log("", 2, eos=True),
    log("read  12 files", 3),
    *(
        log(line, 1000 + index, job_id="b")
        for index, line in enumerate(TRACEBACK_LINES)
    ),
    log("read 3 files", 1),
    None,
    "[]",
    json.dumps({"job_id": "a"}),
]
TRANSITIONS = [
    transition("a", "plugin", 0),
    transition("a", "completed", 1000, SUCCEEDED),
    transition("b", "plugin", 5),
    transition("b", "plugin", 6, error="slow"),
    transition("b", "completed", 3005, SUCCEEDED),
    transition("old", "upload", -3600),
]

# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "step_durations": (
        "job_id outcome queue_us run_us",
        [
            ("a", SUCCEEDED, 5 * SECOND, 900 * SECOND),
            ("b", ERRORED, None, 1800 * SECOND),
            ("c", ERRORED, None, -(10**7)),
        ],
    ),
    "stale_status_reports": (
        "entry_id stored_status reason behind_us hides_end",
        [(4, SUCCEEDED, "resent", 0, False), (8, STARTED, "late", 10 * SECOND, True)],
    ),
    "unconfirmed_terminals": ("entry_id delay_us", [(6, None), (8, None)]),
    "running_steps_peak": (
        "day peak peak_at busy_us",
        [(DAY, 1, at(0), 2700 * SECOND)],
    ),
    "image_reliability": (
        "runs ended failed out_of_memory p50_us",
        [(3, 3, 2, 1, 900 * SECOND)],
    ),
    "resource_usage_by_user": (
        "auid runs core_hours memory_mb_hours",
        [("cube", 2, 0.25 + 0.5, 75 + 300)],
    ),
    "failure_spike_days": (
        "day ended failed base_ended spike",
        [(DAY, 3, 2, 0, False)],
    ),
    "job_lineage": (
        "job_id parent_job_id root_job_id depth",
        [("a", None, "a", 0), ("b", "a", "a", 1), ("c", "b", "a", 2)],
    ),
    "failure_impact": (
        "job_id failed_job_id distance failed_ancestors",
        [("c", "b", 1, 1)],
    ),
    "lineage_critical_path": (
        "root_job_id jobs critical_us last_job_id",
        [("a", 3, 2700 * SECOND, "b")],
    ),
    "traceback_extract": (
        "entry_id body_lines frames exception closing_line",
        [(3, 2, 1, "MemoryError", TRACEBACK_LINES[-1])],
    ),
    "failure_log_tail": (
        "job_id pos line",
        [("b", pos, line) for pos, line in enumerate(TRACEBACK_LINES, 1)],
    ),
    "log_message_patterns": (
        "pattern lines",
        [
            ('File "tool.py"', 1),
            ("MemoryError: <*> GB", 1),
            (TRACEBACK_LINES[0], 1),
            ("grow()", 1),
            ("read <*> files", 2),
        ],
    ),
    "log_completeness_audit": (
        "job_id lines late_lines verdict",
        [("a", 2, 1, "late_lines"), ("b", 4, 0, "missing_eos"), ("c", 0, 0, "no_logs")],
    ),
    "payload_quality_daily": (
        "event_type missing malformed off_schema resent fresh",
        [
            ("logs", 1, 1, 1, 1, 7),
            ("status", 0, 0, 0, 1, 8),
            ("workflow", 0, 0, 0, 0, 6),
        ],
    ),
    "shard_skew": (
        "pos job_id events job_share shard_share",
        [(1, "a", 4, 0.5, 1), (2, "b", 4, 0.5, 1)],
    ),
    "workflow_paths": (
        "path jobs jobs_with_error",
        [("plugin>completed", 2, 1), ("upload", 1, 0)],
    ),
    "workflow_latency_daily": (
        "day jobs p50_us p95_us",
        [(DAY, 2, 1000 * SECOND, 3000 * SECOND)],
    ),
    "stuck_workflows": (
        "job_id current_step idle_us diagnosis",
        [("old", "upload", 7200 * SECOND, "no_container")],
    ),
    "job_summary": (
        "job_id failed_steps current_step lines error_lines first_error",
        [
            ("a", 0, "completed", 2, 0, None),
            ("b", 1, "completed", 4, 2, TRACEBACK_LINES[0]),
            ("c", 0, None, 0, 0, None),
            ("old", 0, "upload", 0, 0, None),
        ],
    ),
    "container_drift": (
        "seq snapshot_status feed_status feed_seq",
        [(3, SUCCEEDED, STARTED, 1), (5, STARTED, None, None)],
    ),
    "vanished_containers": ("seq last_status", [(4, STARTED)]),
    "container_inventory": (
        "container idle_us leaked",
        [("y", 3601 * SECOND, True), ("z", 3600 * SECOND, False)],
    ),
    "node_failure_rates": (
        "node pods blocked crashed failure_rate",
        [("n1", 2, 1, 1, 0.5)],
    ),
    "log_line_reassembly": (
        "line_no raw_line first_seq last_seq",
        [(1, "one", 1, 1), (2, "two", 1, 3), (3, "3", 3, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    landing = LandingZone(spark, tmp_path_factory.mktemp("history"))
    streams = {
        "status_stream": STATUSES,
        "log_stream": LOGS,
        "workflow_stream": TRANSITIONS,
    }
    landing.land(
        **{
            name: [
                make_entry(entry_id, payload)
                for entry_id, payload in enumerate(payloads)
            ]
            for name, payloads in streams.items()
        },
        workflow_requests=[
            request(1, "a", output_dir="p"),
            request(
                2,
                "b",
                input_dirs="p",
                output_dir="q",
                cpu_limit=500,
                number_of_workers=2,
            ),
            request(3, "c", input_dirs="q"),
        ],
        container_events=[
            docker_event(1, "start", "x"),
            docker_event(4, "destroy", "x"),
            docker_event(6, "die", "y", -1),
            docker_event(7, "die", "z"),
        ],
        container_inspects=[
            make_sweep_row(2, "x", running=True),
            make_sweep_row(3, "x", status="exited", exit_code=0),
            make_sweep_row(5, "x", running=True),
        ],
        k8s_pod_events=[
            pod(1, "p", waiting={"reason": "ErrImagePull"}),
            pod(2, "p", terminated={"exit_code": 1}),
            pod(3, "q", terminated={"exit_code": 0}),
        ],
        log_chunks=[
            (seq, at(0), 1, "docker", "x", text)
            for seq, text in enumerate(["one\r\nt", None, "wo\n3"], 1)
        ],
    )

    def run_report(name):
        return rows(
            discover_queries()[name](spark, landing.path), *EXPECTED[name][0].split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1]
