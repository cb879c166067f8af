"""Tests for strict payload decoding, regardless of JSON formatting. Invalid payloads are synthetic."""

import json

import pytest

from jobtrail.model import LOGS, STATUS
from jobtrail.operators.requests import parse_requests
from jobtrail.sources.payloads import (
    decode_events,
    decode_log_end_markers,
    encode_event,
    parse_entries,
)
from jobtrail.sources.schemas import ENTRY_SCHEMA, TABLE_SCHEMAS
from tests.landing import at, make_entry, request
from tests.support import frame, rows

FULL_PAYLOAD = {
    "event_id": "e",
    "job_id": "j",
    "job_type": "copy",
    "status": "started",
    "previous_status": None,
    "image": 'a "b" \\ ü',
    "cmd": "",
    "message": "",
    "exit_code": -1,
    "timestamp": "2026-01-01T00:00:00+00:00",
    "source": "docker",
}


def collect_validation_errors(spark, payloads):
    entries = frame(
        spark,
        [make_entry(entry_id, data) for entry_id, data in enumerate(payloads)],
        ENTRY_SCHEMA,
    )
    return [
        error
        for _, error in rows(parse_entries(entries, STATUS), "entry_id", "problem")
    ]


def compact(members):
    return json.dumps(members, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize(
    "write", [compact, lambda members: json.dumps(members, indent=1, sort_keys=True)]
)
def test_fields_are_validated_against_schema(spark, write):
    valid_cases = [
        {},
        {"job_id": ""},
        {"exit_code": None},
        {"exit_code": 2**31 - 1},
        {"Status": {"unknown": [1]}},
    ]
    invalid_cases = [
        {"job_id": 7},
        {"job_type": "plugin "},
        {"status": "Started"},
        {"previous_status": ""},
        {"image": None},
        {"cmd": ["a"]},
        {"event_id": None},
        {"exit_code": 2**31},
        {"exit_code": 1.5},
        {"exit_code": True},
        {"timestamp": None},
        {"timestamp": "yesterday"},
    ]
    payloads = [
        write({**FULL_PAYLOAD, **overrides})
        for overrides in valid_cases + invalid_cases
    ]
    assert collect_validation_errors(spark, payloads) == [None] * len(valid_cases) + [
        "off_schema"
    ] * len(invalid_cases)


def test_payload_must_be_a_single_json_object(spark):
    text = compact(FULL_PAYLOAD)
    malformed = [
        "",
        "null",
        "7",
        text[:-1],
        text + text,
        text + ",1",
        text + ",1]",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    assert collect_validation_errors(spark, malformed) == ["malformed"] * len(malformed)
    assert collect_validation_errors(spark, [None, "{}", f" {text}\n"]) == [
        "missing",
        "off_schema",
        None,
    ]


def test_missing_fields_use_defaults(spark):
    entries = frame(
        spark, [make_entry(5, {"job_id": "j", "job_type": "copy"})], ENTRY_SCHEMA
    )
    [(event_id, *fields)] = rows(
        decode_events(entries, LOGS), "event_id", "line", "stream", "eos", "event_time"
    )
    assert len(event_id) == 24
    assert fields == ["", "stdout", False, at(5)]


def test_decode_encode_round_trip_preserves_payload(spark):
    events = decode_events(
        frame(spark, [make_entry(1, compact(FULL_PAYLOAD))], ENTRY_SCHEMA), STATUS
    )
    assert rows(events.select(encode_event(STATUS))) == [(compact(FULL_PAYLOAD),)]


def test_log_end_markers_are_detected_regardless_of_json_formatting(spark):
    step_fields = '"job_id": "j", "job_type": "copy"'
    payloads = [
        f'{{{step_fields}, "\\u0065os" :\ntrue}}',
        f'{{{step_fields}, "line": "true"}}',
        f'{{{step_fields}, "eos": false}}',
    ]
    entries = frame(
        spark,
        [make_entry(entry_id, data) for entry_id, data in enumerate(payloads)],
        ENTRY_SCHEMA,
    )
    assert rows(decode_log_end_markers(entries), "entry_id") == [(0,)]


def test_parse_requests_reports_invalid_fields(spark):
    submissions = [
        request(1, "a", image="", entrypoint=[]),
        request(2, "a", env=["x", None], args=[1], cpu_limit={"a": 1}, auid="u"),
        {**request(3, "a"), "body": "{}"},
        {**request(4, "a"), "body": None},
    ]
    parsed = parse_requests(
        frame(spark, submissions, TABLE_SCHEMAS["workflow_requests"])
    )
    invalid_fields = [
        bad_fields for _, bad_fields in rows(parsed, "request_id", "bad_fields")
    ]
    assert invalid_fields == ["", "args,cpu_limit,env", "entrypoint,image", "body"]
