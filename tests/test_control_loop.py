"""End-to-end control loop tests using a fake control plane whose containers exit immediately."""

import json
import time
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobtrail import cli, lookups
from jobtrail.model import ERRORED, JOB_TYPES, SUCCEEDED
from jobtrail.operators.flushing import CleanupPolicy
from jobtrail.streaming.control import ControlLoop, get_sent_requests_table
from tests.landing import DOCKER_WORKER_LABELS, request
from tests.support import get_physical_plan, rows


class FakeContainerRuntime:
    """Fake runtime that writes events and logs to the landing zone for each container it is asked to start."""

    def __init__(self, landing, failing=(), refused=(), closed="eof"):
        self.landing = landing
        self.failing = failing
        self.refused = refused
        self.closed = closed
        self.removed = []
        self._seq = count()

    def __call__(self, requests):
        for job_id, step, action in rows(requests, "job_id", "step", "action"):
            if action == "remove":
                self.removed.append((job_id, step))
            elif step in self.refused:
                self.landing.land(
                    schedule_responses=[(job_id, step, 1, None, "no such image")]
                )
            else:
                self.run(job_id, step)

    def run(self, job_id, step):
        name = job_id if step == "plugin" else f"{job_id}-{step}"
        now = datetime.now(UTC)
        attributes = {
            **DOCKER_WORKER_LABELS,
            "name": name,
            "exitCode": str(int(name in self.failing)),
        }
        self.landing.land(
            container_inspects=[
                (
                    next(self._seq),
                    now,
                    "lookup",
                    name,
                    name,
                    {"labels": DOCKER_WORKER_LABELS},
                )
            ],
            log_chunks=[
                (
                    next(self._seq),
                    now,
                    1,
                    "docker",
                    name,
                    f"{step} began\n{step} ended\n",
                    self.closed,
                )
            ],
            container_events=[
                (next(self._seq), now, "container", "die", name, attributes)
            ],
        )


def test_container_events_drive_workflows_to_completion(landing, store):
    landing.land(
        workflow_requests=[
            request(1, "good", copy=False, upload=False),
            request(2, "bad"),
        ]
    )
    runtime = FakeContainerRuntime(landing, failing=["bad-copy"])
    ControlLoop(landing.data, store, runtime, ["podman"]).run_until_idle()
    assert rows(store.job_workflow.read(), "job_id", "current_step", "status") == [
        ("bad", "completed", "failed"),
        ("good", "completed", SUCCEEDED),
    ]
    assert sorted(runtime.removed) == sorted(
        (job, step) for job in ("good", "bad") for step in JOB_TYPES
    )
    history = lookups.workflow_history(store, "bad").collect()
    assert [event.current_step for event in history] == [
        "copy",
        "delete",
        "cleanup",
        "completed",
    ]


def test_cleanup_runs_after_quiet_period_when_log_has_no_eof(landing, store):
    landing.land(workflow_requests=[request(1, "a", copy=False, upload=False)])
    runtime = FakeContainerRuntime(landing, refused=["plugin"], closed="error")
    queries = ControlLoop(
        landing.data, store, runtime, ["docker"], CleanupPolicy(quiet_seconds=15)
    ).start("1 second")
    try:
        deadline = time.monotonic() + 240
        while (
            not runtime.removed
            and time.monotonic() < deadline
            and all(query.isActive for query in queries)
        ):
            time.sleep(0.5)
        assert [query.exception() for query in queries] == [None] * len(queries)
    finally:
        for query in queries:
            query.stop()
    [(ended_at,)] = rows(store.job_status.read(), "updated_at")
    [(removed_at,)] = rows(
        store.outbox.read().filter(col("action") == "remove").agg(F.min("requested_at"))
    )
    assert (removed_at - ended_at).total_seconds() >= 15


def test_cli_runs_services_and_lookups(landing, store, capsys):
    def run_cli(*args):
        cli.main([*args, "--warehouse", store.root])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    landing.land(workflow_requests=[request(1, "a", copy=False, upload=False)])
    runtime = FakeContainerRuntime(landing, failing=["a"])
    runtime.run("a", "plugin")
    runtime.run("a", "delete")
    run_cli(
        "run",
        "--telemetry",
        landing.path,
        "--patience",
        "0",
        "--control-plane",
        "tests.support:rows",
    )
    assert get_sent_requests_table(store).read().count() == 2 + len(JOB_TYPES)

    assert [step["status"] for step in run_cli("show", "status", "a")] == [
        ERRORED,
        SUCCEEDED,
    ]
    assert [
        state["status"] for job in "aA" for state in run_cli("show", "workflow", job)
    ] == [ERRORED, "not_found"]
    page = run_cli("show", "logs", "a", "--limit", "2", "--offset", "1")
    assert [(line["line"], line["total"]) for line in page] == [
        ("plugin ended", 4),
        ("delete began", 4),
    ]
    timeline = run_cli("show", "story", "a")
    assert [frame["event_type"] for frame in timeline] == ["status"] * 2 + [
        "workflow"
    ] * 4 + ["logs"] * 4
    assert sum(shard["entries"] for shard in run_cli("metrics")) == 4 + 6
    assert run_cli("reclaim") == []
    assert "EqualTo(job_id,a)" in get_physical_plan(lookups.get_log_page(store, "a"))
    expired = run_cli("expire-logs", "--days", "0")
    assert (
        sum(line.get("removed_lines", 0) for line in expired) == 4
        and "log_date=" in expired[-1]["retired_folder"]
    )
    assert run_cli("replay-dead-letters") == []
    assert (
        run_cli("trim", "--cap", "1")
        and sum(shard["entries"] for shard in run_cli("metrics")) == 2
    )
