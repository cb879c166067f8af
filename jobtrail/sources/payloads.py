"""Strict JSON decoding and encoding for stream and submission payloads.

`from_json` parses the values, but it coerces numbers to strings, ignores trailing text and cannot
distinguish null from missing fields. If the values round-trip to identical text, as they do for
producer output, none of that has happened. Only the remaining payloads are parsed a second time,
as variants, to determine their JSON types.

Invalid input never fails a job; it is flagged so that each consumer can drop or quarantine it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    forall,
    from_json,
    inline,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from jobtrail.functions.binding import let
from jobtrail.functions.ids import log_event_id, status_event_id, workflow_event_id
from jobtrail.functions.times import format_iso_timestamp, parse_time
from jobtrail.model import DOCKER, JOB_TYPES, LOGS, STATUS, STATUSES, WORKFLOW

# Reasons an entry can fail validation.
MISSING = "missing"
MALFORMED = "malformed"
SCHEMA_MISMATCH = "off_schema"

STRING_ARRAY_TYPE = "array<string>"

# Accepted variant types for each column type, followed by the variant type of a JSON null.
_JSON_TYPES = {
    "string": ["STRING"],
    "int": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    STRING_ARRAY_TYPE: ["ARRAY<STRING>", "ARRAY<VOID>"],
}
_JSON_NULL = "VOID"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class Field:
    """The type, constraints and default of a JSON object field."""

    name: str
    type: str = "string"
    required: bool = False
    nullable: bool = False
    default: str | int | bool | None = None
    choices: tuple[str, ...] = ()

    def or_default(self, value: Column) -> Column:
        """Return the value, or the field's default if it is null. Arrays default to empty."""
        if self.type == STRING_ARRAY_TYPE:
            return coalesce(value, array())
        return value if self.default is None else coalesce(value, lit(self.default))

    def is_usable(self, value: Column) -> Column:
        """Check that the value is non-null and allowed for this field."""
        if self.choices:
            return value.isNotNull() & value.isin(*self.choices)
        if self.type == STRING_ARRAY_TYPE:
            return value.isNotNull() & forall(
                value, lambda element: element.isNotNull()
            )
        return value.isNotNull()

    def accepts(self, value: Column, json_type: Column) -> Column:
        """Check that the value and its JSON type are valid. `json_type` is null for a missing field."""
        return (
            when(json_type.isNull(), not self.required)
            .when(json_type == _JSON_NULL, self.nullable)
            .otherwise(json_type.isin(_JSON_TYPES[self.type]) & self.is_usable(value))
        )


_EVENT_ID = Field("event_id")
_TIMESTAMP = Field("timestamp")
_JOB_ID = Field("job_id", required=True)
_JOB_TYPE = Field("job_type", required=True, choices=JOB_TYPES)


@dataclass(frozen=True)
class EventFormat:
    """The JSON members of a stream's events, in the order producers serialize them."""

    members: tuple[Field, ...]
    derived_id: Callable[[], Column]

    @property
    def fields(self) -> list[Field]:
        """All members except the event ID and timestamp common to every event."""
        return [
            member for member in self.members if member not in (_EVENT_ID, _TIMESTAMP)
        ]

    @property
    def names(self) -> list[str]:
        """The column names of `fields`."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema string for `fields`."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# Wire formats of the three streams, with defaults for missing fields.
EVENT_FORMATS = {
    STATUS: EventFormat(
        (
            _EVENT_ID,
            _JOB_ID,
            _JOB_TYPE,
            Field("status", required=True, choices=STATUSES),
            Field("previous_status", nullable=True, choices=STATUSES),
            Field("image", default=""),
            Field("cmd", default=""),
            Field("message", default=""),
            Field("exit_code", "int", nullable=True),
            _TIMESTAMP,
            Field("source", default=DOCKER),
        ),
        status_event_id,
    ),
    LOGS: EventFormat(
        (
            _EVENT_ID,
            _JOB_ID,
            _JOB_TYPE,
            Field("container_name", default=""),
            Field("line", default=""),
            Field("stream", default="stdout"),
            Field("eos", "boolean", default=False),
            _TIMESTAMP,
        ),
        log_event_id,
    ),
    WORKFLOW: EventFormat(
        (
            _EVENT_ID,
            _JOB_ID,
            Field("current_step", required=True),
            Field("current_step_status", required=True),
            Field("workflow_status", required=True),
            Field("error", nullable=True),
            _TIMESTAMP,
        ),
        workflow_event_id,
    ),
}


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into a map of variants, or return null if the text is not exactly one object."""
    # The parser ignores anything after the first value. Wrap the text in an array, followed by its
    # checksum, to verify that it contains a single value.
    checksum = crc32(text.cast("binary"))

    def extract_members(wrapped: Column) -> Column:
        is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == checksum
        return when(
            is_single_value, try_variant_get(wrapped, "$[0]", "map<string, variant>")
        )

    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    return let(wrapped, extract_members)


def _infer_json_types(text: Column) -> Column:
    return transform_values(
        parse_json_members(text), lambda _, member: schema_of_variant(member)
    )


@cache
def _build_parsing_columns(
    column: str, fields: tuple[Field, ...]
) -> tuple[Column, Column, Column]:
    text = col(column)
    values = {field: col("_values")[field.name] for field in fields}

    def find_invalid_fields(json_types: Column) -> Column:
        sorted_fields = sorted(fields, key=lambda field: field.name)
        names = (
            when(~field.accepts(values[field], json_types[field.name]), field.name)
            for field in sorted_fields
        )
        return when(json_types.isNotNull(), concat_ws(",", *names))

    is_canonical = to_json("_values", _KEEP_NULLS_OPTIONS) == text
    for field, value in values.items():
        is_canonical &= (
            field.is_usable(value) | value.isNull()
            if field.nullable
            else field.is_usable(value)
        )
    typed_columns = (
        field.or_default(value).alias(field.name) for field, value in values.items()
    )
    return (
        from_json(
            text, ", ".join(f"`{field.name}` {field.type}" for field in fields)
        ).alias("_values"),
        when(is_canonical, "")
        .otherwise(let(_infer_json_types(text), find_invalid_fields))
        .alias("_bad_fields"),
        # The generator blocks predicate pushdown, which would make Spark parse the JSON again.
        inline(array(struct(*typed_columns, col("_bad_fields").alias("bad_fields")))),
    )


def parse_objects(df: DataFrame, column: str, fields: tuple[Field, ...]) -> DataFrame:
    """Parse the JSON in `column`, adding one typed column per field and `bad_fields`.

    `bad_fields` is '' for a valid object, a sorted, comma-separated list of missing or invalid
    fields for an invalid one, and null if the text is not exactly one JSON object.
    """
    for step in _build_parsing_columns(column, fields):
        df = df.select("*", step)
    return df.drop("_values", "_bad_fields")


@cache
def _build_envelope_columns(event_type: str) -> tuple[dict[str, Column], ...]:
    raw_timestamp = col("timestamp")
    bad_fields = col("bad_fields")
    event_id = col("event_id")
    event_time = when(raw_timestamp.isNull(), col("added_at")).otherwise(
        parse_time(raw_timestamp)
    )
    validation_error = (
        when((bad_fields == "") & col("event_time").isNotNull(), None)
        .when(bad_fields.isNotNull(), SCHEMA_MISMATCH)
        .when(col("data").isNotNull(), MALFORMED)
        .otherwise(MISSING)
    )
    derived_id = EVENT_FORMATS[event_type].derived_id()
    return (
        {"event_time": explode(array(event_time))},
        {
            "problem": validation_error,
            "event_id": when(event_id != "", event_id).otherwise(derived_id),
        },
    )


def parse_entries(entries: DataFrame, event_type: str) -> DataFrame:
    """Parse stream entries, adding the event columns and `problem`, which is null for valid entries.

    Event columns are undefined for invalid entries. A missing timestamp defaults to the arrival
    time, and a missing event ID defaults to the derived ID.
    """
    parsed = parse_objects(entries, "data", EVENT_FORMATS[event_type].members)
    for columns in _build_envelope_columns(event_type):
        parsed = parsed.withColumns(columns)
    return parsed.drop("timestamp", "bad_fields")


def is_valid() -> Column:
    """Return a predicate matching the valid rows from `parse_entries`."""
    return col("problem").isNull()


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid events from `parse_entries` output, without their raw payloads."""
    return parsed.filter(is_valid()).drop("data", "problem")


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Set `data` to null for valid rows, roughly halving the size of `parse_entries` output."""
    return parsed.withColumn("data", when(~is_valid(), col("data")))


def decode_events(entries: DataFrame, event_type: str) -> DataFrame:
    """Decode stream entries into typed events, dropping invalid entries."""
    return filter_valid_events(parse_entries(entries, event_type))


def decode_log_end_markers(entries: DataFrame) -> DataFrame:
    """Decode the end-of-log markers in a log stream.

    JSON has only one representation of `true`, so a substring prefilter avoids parsing most lines.
    """
    return decode_events(entries.filter(col("data").contains("true")), LOGS).filter(
        "eos"
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return to_json(struct(*columns), _KEEP_NULLS_OPTIONS)


def encode_event(event_type: str) -> Column:
    """Encode an event as a JSON payload. This is the inverse of `decode_events`."""
    timestamp = format_iso_timestamp("event_time").alias(_TIMESTAMP.name)
    return to_json_object(
        *(
            timestamp if field is _TIMESTAMP else field.name
            for field in EVENT_FORMATS[event_type].members
        )
    )
