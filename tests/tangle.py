"""Generate fuzzed telemetry for tests, designed to maximize key and timestamp collisions.

Job IDs, names and timestamps have low cardinality, so ties, duplicates and out-of-order events are common.
Every nullable field is sometimes null, and some payloads are deliberately corrupted.
"""

import json
from datetime import timedelta, timezone
from itertools import product
from random import Random

from jobtrail.functions.naming import TYPE_LABELS
from jobtrail.model import (
    EVENT_TYPES,
    JOB_TYPES,
    STATUSES,
    TERMINAL_STATUSES,
    WORKFLOW_STEPS,
)
from tests.landing import (
    DOCKER_WORKER_LABELS,
    KUBERNETES_WORKER_LABELS,
    at,
    make_status_payload,
    request,
)

JOBS = ["hot"] * 5 + ["a", "b", "c", "d", "e", "f", "g", "B", "é ", ""]
NAMES = [
    "hot",
    "hot",
    "hot-copy",
    "a-copy",
    "a",
    "a-upload",
    "a-delete",
    "b-copy-copy",
    "b-delete",
    "hardcopy",
]
LINES = [
    "",
    "ok",
    "Cache-Miss: cache miss 12 /tmp/x",
    "Größe der Maske",
    "TIMEOUT timeout timeouts",
    "[error] boom",
    " FATAL: scratch space gone",
    "WARN slow",
    "Traceback (most recent call last):",
    '  File "x.py", line 3',
    "\traise",
    "KeyError: 'x'",
]
LINE_ENDS = ["\n", "\n", "\r\n", "\n\n", "\x85", "\N{LINE SEPARATOR}", "\x1c", ""]
TIME_SPAN_SECONDS = 3700


class _TelemetryFuzzer(Random):
    def pick(self, *values):
        return self.choice(values)

    def maybe(self, value, null_probability=0.15):
        return None if self.random() < null_probability else value

    def some(self, make_item):
        return self.maybe(
            [self.maybe(make_item(), 0.1) for _ in range(self.pick(0, 1, 1, 1, 2, 3))],
            0.1,
        )

    def arrivals(self, num_rows, make_row):
        """Generate rows ordered by sequence number and time. Sequence numbers are dense, so tables often share them."""
        seq_numbers = sorted(self.sample(range(10, 2 * num_rows + 10), num_rows))
        seconds = (
            seq * TIME_SPAN_SECONDS // (2 * num_rows + 10) // 10 * 10
            for seq in seq_numbers
        )
        return [
            (seq, at(second), *make_row(second))
            for seq, second in zip(seq_numbers, seconds)
        ]

    def moment(self, second):
        return at(
            second + self.pick(0, 0, -10, -60, -70, 10, 60, -400, -5000, -86_400, -0.25)
        )

    def time_text(self, second):
        text = (
            self.moment(second)
            .astimezone(timezone(timedelta(hours=self.pick(0, 0, 0, 2, -9.5))))
            .isoformat()
        )
        return self.pick(
            text,
            text,
            text.replace("+00:00", "Z"),
            text.replace(".750000", ".750000999"),
        )

    def labels(self, base_labels):
        type_labels = {
            key: self.pick(*JOB_TYPES, "", "odd", None) for key in TYPE_LABELS
        }
        return self.maybe(
            {
                **base_labels,
                **{
                    key: value
                    for key, value in type_labels.items()
                    if self.random() < 0.3
                },
            },
            0.05,
        )

    def payload(self, fields):
        random_value = self.random()
        if random_value < 0.15:
            del fields[self.choice(list(fields))]
        elif random_value < 0.22:
            fields[self.choice(list(fields))] = self.pick(
                None, 1.5, [1], {"a": "b"}, 2**40
            )
        text = json.dumps(
            fields,
            separators=self.pick((",", ":"), (", ", ": ")),
            ensure_ascii=self.pick(True, False),
        )
        return (
            self.pick(None, "", text[:-5], text + "x", f"[{text}]", "null")
            if random_value > 0.95
            else text
        )

    def entries(self, num_rows, make_fields):
        def make_entry(second):
            event_id = self.pick("", f"id{self.randrange(num_rows * 2)}")
            event = {"event_id": event_id, "job_id": self.choice(JOBS), **make_fields()}
            event["timestamp"] = self.time_text(second)
            return self.pick(0, 0, 1, 7), self.payload(event)

        return self.arrivals(num_rows, make_entry)

    def status(self):
        return {
            "job_type": self.choice(JOB_TYPES),
            "status": self.pick(
                *STATUSES, "started", "finishedSuccessfully", "finishedSuccessfully"
            ),
            "message": self.pick("die", "oom"),
            "exit_code": self.pick(None, 0, 137),
        }

    def log(self):
        step = {
            "job_type": self.choice(JOB_TYPES),
            "container_name": self.pick("", "c"),
        }
        return {
            **step,
            "line": self.choice(LINES),
            "stream": "",
            "eos": self.random() < 0.2,
        }

    def transition(self):
        return {
            "current_step": self.pick(*WORKFLOW_STEPS, "other"),
            "current_step_status": "started",
            "workflow_status": self.pick(
                "running", "running", "failed", "finishedSuccessfully"
            ),
            "error": self.pick(None, "", "boom"),
        }

    def docker_event(self, second):
        base_attributes = {
            "name": self.maybe(self.choice(NAMES)),
            "image": self.pick("i", "", None),
            "exitCode": self.pick(
                "0", "0", " +0 ", "1", "x", "1.0", "99999999999", None
            ),
        }
        action = self.pick(
            "create",
            "start",
            "die",
            "die",
            "kill",
            "oom",
            "destroy",
            "destroy",
            "pause",
        )
        nanos = self.pick(
            0,
            None,
            int(self.moment(second).timestamp()) * 10**9 + self.pick(0, 999, 1000),
        )
        attributes = {**base_attributes, **(self.labels(DOCKER_WORKER_LABELS) or {})}
        return (
            self.pick(*["container"] * 9, "volume"),
            action,
            self.pick(*"xxxyzw"),
            attributes,
            nanos,
        )

    def inspect(self, second):
        timestamps = (
            "0001-01-01T00:00:00Z",
            self.time_text(second),
            self.time_text(0),
            "2026-02-30T00:00:00Z",
            None,
        )
        state = {
            "status": self.pick("created", "exited", "exited", "removing", None),
            **{
                flag: self.pick(True, None, *[False] * 5)
                for flag in ("running", "paused", "oom_killed", "dead")
            },
            "exit_code": self.pick(0, 0, 1, None),
            "started_at": self.choice(timestamps),
            "finished_at": self.choice(timestamps),
        }
        config = {
            "image": self.maybe("j"),
            "cmd": self.some(lambda: "go"),
            "labels": self.labels(DOCKER_WORKER_LABELS),
        }
        name = self.maybe(self.pick("/", "//", "") + self.choice(NAMES), 0.05)
        cause = self.pick("list", "sweep", "sweep", "lookup")
        return (
            cause,
            self.pick(*"xxxyz"),
            name,
            self.maybe(config, 0.05),
            self.maybe(state),
        )

    def watch(self):
        return self.pick("LISTED", "ADDED", "DELETED", *["MODIFIED"] * 4), self.pick(
            *["default"] * 9, "other"
        )

    def condition(self):
        return {
            "type": self.pick("Failed", "Done"),
            "status": self.pick("True", "", None),
        }

    def job(self, second):
        containers = self.some(
            lambda: {
                "image": self.maybe("i"),
                "command": self.some(lambda: "go"),
                "args": ["-q"],
            }
        )
        status = {
            "conditions": self.some(self.condition),
            **{
                counter: self.pick(None, None, 0, 1)
                for counter in ("active", "succeeded", "failed")
            },
            "start_time": self.maybe(self.moment(second), 0.4),
            "completion_time": self.maybe(self.moment(second), 0.4),
        }
        template = self.maybe({"labels": self.labels({}), "containers": containers})
        labels = self.labels(KUBERNETES_WORKER_LABELS)
        return (
            *self.watch(),
            self.choice(NAMES[:5]),
            labels,
            self.maybe(at(0)),
            template,
            self.maybe(status),
        )

    def container(self):
        reason = self.pick(
            "ErrImagePull", "CreateContainerError", "ContainerCreating", None
        )
        state = self.pick(
            {"waiting": {"reason": reason, "message": self.pick("no", "", None)}},
            {"running": {"started_at": None}},
            {"terminated": {"exit_code": self.pick(0, 1, 137, None)}},
        )
        return {"image": self.maybe("i"), "state": self.maybe(state)}

    def pod(self, second):
        labels = {
            **(self.labels(KUBERNETES_WORKER_LABELS) or {}),
            "job-name": self.maybe(self.choice(NAMES[:5])),
        }
        owners = self.some(
            lambda: {
                "kind": self.pick("Job", "Job", "Set"),
                "name": self.pick(*NAMES[:5], "", None),
            }
        )
        metadata = (
            self.pick(*"pppqrstuv"),
            self.pick(*"xxyz"),
            labels,
            owners,
            self.pick("n1", "n2", None),
        )
        return (
            *self.watch(),
            *metadata,
            self.some(self.container),
            self.some(self.container),
        )

    def chunk(self, second):
        def make_log_line():
            prefix = self.pick(
                f"{self.time_text(second)} ",
                self.time_text(second),
                "2026-13-01T00:00:00Z ",
                " ",
                "",
            )
            return prefix + self.choice(LINES) + self.choice(LINE_ENDS)

        text = self.maybe("".join(make_log_line() for _ in range(self.randrange(4))))
        close_reason = self.pick(None, None, None, "eof", "error", "waiting")
        return (
            self.pick(1, 1, 2, 3),
            self.pick("docker", "kubernetes"),
            self.pick(*"xxyzw"),
            text,
            close_reason,
        )

    def request(self, second):
        body = {
            "image": self.pick("i", "j", ""),
            "entrypoint": self.pick([], ["run"], ["run"], ["run", None]),
            "input_dirs": self.pick(*"ppq", "q/", ""),
            "output_dir": self.pick(*"ppq", ""),
            "cpu_limit": self.pick(500, 0, -1),
            "auid": self.pick("u", "v"),
        }
        job_id = self.pick(self.choice(JOBS), f"run{second}")
        return (
            job_id,
            self.payload(body),
            self.pick(True, False, None),
            self.pick(True, False, None),
        )

    def answer(self, job_id, step, attempt):
        error = self.pick(*[None] * 10, "", "refused")
        return (
            job_id,
            step,
            attempt,
            self.pick(*["notStarted"] * 10, *TERMINAL_STATUSES, None),
            error,
        )

    def call(self, second):
        endpoint = self.pick(
            "log_history",
            "log_history",
            "status_history",
            "workflow_state",
            "all",
            *EVENT_TYPES,
        )
        timestamps = (
            at(second + self.pick(0, 10, 200)),
            self.maybe(at(second + self.pick(-10, 0, 10, 300, 2000))),
        )
        pagination = (
            self.pick(None, -1, 0, 3, 2**31 - 1),
            self.pick(None, -1, 0, 2, 40, 2**31 - 1),
        )
        return self.pick(*JOBS, "unknown"), endpoint, *timestamps, *pagination

    def ledger_row(self, entry_id, event_type):
        return (
            entry_id,
            event_type,
            self.pick(0, 0, 5),
            "w",
            self.randrange(8),
            self.pick(0, 29_999, 30_000, 10**6),
        )

    def with_repeats(self, values):
        return values + self.sample(values, len(values) // 5)


def _make_initial_entries(events: list[dict]) -> list[tuple]:
    return [
        (entry_id, at(0), 0, json.dumps(event)) for entry_id, event in enumerate(events)
    ]


def generate_fuzzed_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all telemetry tables, in arrival order.

    Metadata for container and pod 'w' arrives long after their first logs and events.
    The streams begin with one job that ran the previous day and then stalled.
    """
    fuzzer = _TelemetryFuzzer(seed)
    config = {
        "image": "first",
        "cmd": ["run", None, "now"],
        "labels": DOCKER_WORKER_LABELS,
    }
    running_containers = [{"state": {"running": {"started_at": None}}}]
    previous_day_events = [
        make_status_payload("started", -86_400, job_id="old"),
        make_status_payload("finishedSuccessfully", -80_000, job_id="old"),
    ]
    stalled_event = {
        **previous_day_events[0],
        "current_step": "plugin",
        "current_step_status": "",
        "workflow_status": "running",
    }
    steps = product(dict.fromkeys(JOBS), JOB_TYPES)
    responses = [
        fuzzer.answer(*step, attempt)
        for step in steps
        for attempt in fuzzer.pick([], [2, 1])
    ]
    return {
        "container_events": fuzzer.arrivals(250, fuzzer.docker_event),
        "container_inspects": [
            *fuzzer.arrivals(250, fuzzer.inspect),
            (600, at(TIME_SPAN_SECONDS), "lookup", "w", "/a", config),
        ],
        "k8s_job_events": fuzzer.arrivals(250, fuzzer.job),
        "k8s_pod_events": fuzzer.arrivals(250, fuzzer.pod)
        + [
            (
                600,
                at(TIME_SPAN_SECONDS),
                "ADDED",
                "default",
                "hot",
                "w",
                KUBERNETES_WORKER_LABELS,
                None,
                None,
                running_containers,
            )
        ],
        "log_chunks": fuzzer.arrivals(250, fuzzer.chunk),
        "status_stream": _make_initial_entries(previous_day_events)
        + fuzzer.entries(500, fuzzer.status),
        "log_stream": fuzzer.entries(700, fuzzer.log),
        "workflow_stream": _make_initial_entries([stalled_event])
        + fuzzer.entries(200, fuzzer.transition),
        "pending_entries": [
            fuzzer.ledger_row(n, event_type)
            for event_type in EVENT_TYPES
            for n in fuzzer.sample(range(1000), 250)
        ],
        "workflow_requests": [tuple(request(0, "old").values())]
        + fuzzer.arrivals(150, fuzzer.request),
        "schedule_responses": fuzzer.with_repeats(responses),
        "api_calls": fuzzer.with_repeats(fuzzer.arrivals(120, fuzzer.call)),
    }
