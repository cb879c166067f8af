"""Table-driven tests for row-level column expressions."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat_ws

from jobtrail.functions import ids, naming, statuses, steps, text, times
from jobtrail.model import (
    ERRORED,
    NOT_STARTED,
    STARTED,
    SUCCEEDED,
    UNDEFINED,
    runtime_of,
)
from tests.support import frame, rows

TYPE, OTHER_TYPE = naming.TYPE_LABELS
NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against cases of the form (*input_values, expected)."""

    def assert_cases(schema, expression, cases):
        input_df = frame(
            spark,
            [(index, *case[:-1]) for index, case in enumerate(cases)],
            f"number int, {schema}",
        )
        results = rows(input_df.select("number", expression.alias("result")))
        assert [
            (*case[:-1], result) for case, (_, result) in zip(cases, results)
        ] == cases

    return assert_cases


def test_parses_job_id_and_type_from_name_and_labels(check):
    check(
        "name string, labels map<string, string>",
        concat_ws("/", *naming.parse_job_id_and_type(col("name"), col("labels"))),
        [
            ("j-1", None, "j-1/plugin"),
            ("j-copy", {}, "j/copy"),
            ("j-copy-delete", {}, "j-copy/delete"),
            ("hardcopy", {}, "hardcopy/plugin"),
            ("j-Copy", {}, "j-Copy/plugin"),
            ("j-copy\n", {}, "j-copy\n/plugin"),
            ("-upload", {}, "/upload"),
            ("j-copy", {TYPE: "upload"}, "j/upload"),
            ("j-copy", {TYPE: "", OTHER_TYPE: "delete"}, "j/delete"),
            ("j-copy", {TYPE: "unknown", OTHER_TYPE: "delete"}, "j/copy"),
        ],
    )


def test_docker_action_exit_code_and_status(check):
    exit_code = statuses.die_exit_code(col("action"), col("code"))
    cases = [
        ("die", " +7 ", 7),
        ("die", "1.0", -1),
        ("die", "4294967296", -1),
        ("die", None, -1),
        ("kill", "9", None),
    ]
    check("action string, code string", exit_code, cases)
    check(
        "action string, code string",
        statuses.docker_action_status(col("action"), exit_code),
        [
            ("create", None, NOT_STARTED),
            ("start", None, STARTED),
            ("die", "0", SUCCEEDED),
            ("die", "x", ERRORED),
            ("oom", "0", ERRORED),
            ("pause", None, None),
        ],
    )


def test_docker_states(check):
    check(
        "s struct<status string, running boolean, paused boolean, oom_killed boolean, dead boolean, exit_code int>",
        statuses.docker_state_status(col("s")),
        [
            ({"paused": True, "dead": True}, STARTED),
            ({"status": "created", "dead": True}, NOT_STARTED),
            ({"status": "exited", "exit_code": 0, "oom_killed": True}, ERRORED),
            ({"status": "exited", "exit_code": 0}, SUCCEEDED),
            ({"status": "exited"}, ERRORED),
            ({"status": "removing"}, UNDEFINED),
            (None, UNDEFINED),
        ],
    )


def test_kubernetes_job_states(check):
    check(
        """s struct<conditions array<struct<type string, status string>>,
            active int, succeeded int, failed int, completion_time timestamp>""",
        statuses.kubernetes_job_status(col("s")),
        [
            (
                {
                    "conditions": [None, {"type": "Failed", "status": "True"}],
                    "active": 1,
                },
                ERRORED,
            ),
            (
                {"conditions": [{"type": "Failed", "status": "False"}], "active": 1},
                STARTED,
            ),
            ({"succeeded": 1, "completion_time": NOON}, SUCCEEDED),
            ({"succeeded": 1}, UNDEFINED),
            ({"failed": 0}, UNDEFINED),
            ({}, STARTED),
            (None, STARTED),
        ],
    )


@pytest.mark.parametrize(
    "step, on_success, without_upload, on_failure",
    [
        ("copy", "plugin", "plugin", "delete"),
        ("plugin", "upload", "delete", "delete"),
        ("upload", "delete", "delete", "delete"),
        ("delete", "cleanup", "cleanup", "cleanup"),
    ],
)
def test_step_transitions(check, step, on_success, without_upload, on_failure):
    check(
        "outcome string, requires_upload_job boolean",
        steps.next_step(step, col("outcome")),
        [
            (SUCCEEDED, None, on_success),
            (SUCCEEDED, False, without_upload),
            (UNDEFINED, True, on_failure),
        ],
    )


def test_final_status(check):
    check(
        """copy_status string, plugin_status string, upload_status string, delete_status string,
            requires_copy_job boolean, requires_upload_job boolean""",
        steps.implied_status(),
        [
            (SUCCEEDED, SUCCEEDED, SUCCEEDED, SUCCEEDED, True, True, SUCCEEDED),
            (SUCCEEDED, ERRORED, None, SUCCEEDED, True, False, ERRORED),
            (SUCCEEDED, ERRORED, None, SUCCEEDED, True, None, "failed"),
            (ERRORED, SUCCEEDED, ERRORED, SUCCEEDED, False, False, SUCCEEDED),
            (None, UNDEFINED, None, SUCCEEDED, False, False, "failed"),
            (None, SUCCEEDED, None, None, False, False, "failed"),
        ],
    )


def test_timestamp_parsing_and_formatting(check):
    check(
        "stamp string",
        times.format_iso_timestamp(times.parse_time(col("stamp"))),
        [
            ("2026-01-15T12:01:02.123456789Z", "2026-01-15T12:01:02.123456+00:00"),
            ("2026-01-15T12:01:02.07+05:30", "2026-01-15T06:31:02.070000+00:00"),
            ("2026-01-15T12:00:00.0000009-23:00", "2026-01-16T11:00:00+00:00"),
            ("0001-01-01T00:00:00Z", "0001-01-01T00:00:00+00:00"),
            ("2026-02-30T00:00:00Z", None),
            ("2026-01-15T24:00:00Z", None),
            ("2026-01-15T12:00:00", None),
            ("2026-01-15 12:00:00Z", None),
            ("2026-01-15", None),
        ],
    )
    time_of_day_cases = [
        (NOON, "12:00:00.000"),
        (NOON.replace(microsecond=70_999), "12:00:00.070"),
    ]
    check("time timestamp", times.format_time_of_day("time"), time_of_day_cases)


def test_event_ids_and_shards_match_reference_hashes(check):
    def digest(content):
        return hashlib.sha256(content.encode()).hexdigest()[:24]

    check(
        "job_id string, job_type string, status string, event_time timestamp",
        ids.status_event_id(),
        [
            ("ü", "copy", STARTED, ts, digest(f"ü:copy:started:{ts}"))
            for ts in (NOON, NOON.replace(microsecond=10))
        ],
    )
    check(
        "job_id string, current_step string, current_step_status string, workflow_status string, error string",
        ids.workflow_event_id(),
        [("j", "copy", STARTED, "running", None, digest("j|copy|started|running|"))],
    )
    for num_shards in (1, 8, 12):
        job_ids = ("", "a", "größe", "j" * 300)
        expected = [
            (
                job_id,
                int.from_bytes(hashlib.md5(job_id.encode()).digest()[:8]) % num_shards,
            )
            for job_id in job_ids
        ]
        check("job_id string", ids.shard_of("job_id", num_shards), expected)


def test_severity(check):
    check(
        "line string",
        text.severity(col("line")),
        [
            ("[warn] then [Fatal]", "error"),
            ("ValueError: [WARNING] x", "warn"),
            ("Traceback (most recent call last):", "error"),
            ("OSError: x", "error"),
            ("  KeyError: x", None),
            ("Error: x", None),
            ("DeprecationWarning: x", "warn"),
            ("\N{NO-BREAK SPACE} CRITICAL x", "error"),
            ("WARNING", None),
            ("error: x", None),
            ("", None),
        ],
    )


def test_line_splitting_tokenization_and_message_patterns(check):
    check(
        "t string",
        text.split_lines("t"),
        [("a\r\n\n \x85b\x1dc", ("a", " ", "b", "c")), ("\n", ()), (None, None)],
    )
    check(
        "t string",
        text.tokens("t"),
        [("Cache-Miss_2 Größe", ("cache", "miss", "2", "größe")), ("--", ())],
    )
    check(
        "t string",
        text.alphabetic_tokens("t"),
        [("Read 12 of a3f in TILE_7", ("read", "of", "in", "tile"))],
    )
    check(
        "t string",
        text.message_pattern("t"),
        [(" got\t3kB  from /a b ", "got <*> from <*> b"), (" ", "")],
    )


def test_invalid_arguments_raise_value_error(spark):
    assert [runtime_of(name) for name in ("podman", "openshift")] == [
        "docker",
        "kubernetes",
    ]
    with pytest.raises(ValueError, match="unknown compute environment"):
        runtime_of("swarm")
    with pytest.raises(ValueError, match="at least one shard"):
        ids.shard_of("job_id", 0)
