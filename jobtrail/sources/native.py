"""Parse native Docker and Kubernetes JSON into runtime table rows.

Each reader takes batch or streaming records with one JSON document in `data`. It adds an `outcome` column and,
for each outcome that maps to a table, a struct of that name with the typed row. Invalid records are not repaired.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from jobtrail.functions.times import parse_time
from jobtrail.sources.payloads import parse_json_members
from jobtrail.sources.schemas import TABLE_SCHEMAS

DOCKER_FEEDS = {"event": "container_events", "inspect": "container_inspects"}
KUBERNETES_FEEDS = {"job": "k8s_job_events", "pod": "k8s_pod_events"}
REJECTED = "rejected"
SKIPPED = "skipped"

# Partial schemas of the runtime API objects. Nested fields are listed in the same order as in the
# target table column, so that a cast renames them by position.
_LABELS_TYPE = "map<string, string>"
_DOCKER_EVENT_SCHEMA = f"Type string, Action string, Actor struct<ID string, Attributes {_LABELS_TYPE}>, timeNano bigint"
_DOCKER_INSPECT_SCHEMA = f"""
    Id string, Name string, Config struct<Image string, Cmd array<string>, Labels {_LABELS_TYPE}>,
    State struct<
        Status string, Running boolean, Paused boolean, OOMKilled boolean, Dead boolean,
        ExitCode int, StartedAt string, FinishedAt string>"""
_JOB_SCHEMA = f"""
    metadata struct<namespace string, name string, labels {_LABELS_TYPE}, creationTimestamp string>,
    spec struct<template struct<
        metadata struct<labels {_LABELS_TYPE}>,
        spec struct<containers array<struct<name string, image string, command array<string>, args array<string>>>>>>,
    status struct<
        conditions array<struct<type string, status string>>, active int, succeeded int, failed int,
        startTime string, completionTime string>"""
_CONTAINER_STATUSES_TYPE = """array<struct<
    name string, image string,
    state struct<
        waiting struct<reason string, message string>,
        running struct<startedAt string>,
        terminated struct<exitCode int>>>>"""
_POD_SCHEMA = f"""
    metadata struct<
        namespace string, name string, uid string, labels {_LABELS_TYPE},
        ownerReferences array<struct<kind string, name string>>>,
    spec struct<nodeName string>, status struct<containerStatuses {_CONTAINER_STATUSES_TYPE}, initContainerStatuses {_CONTAINER_STATUSES_TYPE}>"""


def _build_typed_row(table: str, required: list[Column], *optional: Column) -> Column:
    """Build a `table` row from values in column order, or return null if any `required` value is null."""
    row = struct("seq", "received_at", *required, *optional).cast(
        StructType.fromDDL(TABLE_SCHEMAS[table])
    )
    return when(reduce(and_, (value.isNotNull() for value in required)), row)


def _build_nullable_struct(parent: Column, *values: Column) -> Column:
    """Build a struct of `values`, or return null if `parent` is null."""
    return when(parent.isNotNull(), struct(*values))


def _classify_records(
    parsed: DataFrame,
    records: DataFrame,
    typed_rows: dict[str, Column],
    is_skipped: Column,
) -> DataFrame:
    record_types = (
        when(col(record_type).isNotNull(), record_type) for record_type in typed_rows
    )
    outcome = when(
        col("members").isNotNull(), coalesce(when(is_skipped, SKIPPED), *record_types)
    )
    classified = parsed.withColumns(typed_rows).withColumn(
        "outcome", coalesce(outcome, lit(REJECTED))
    )
    return classified.select(*records.columns, *typed_rows, "outcome")


def read_docker(records: DataFrame) -> DataFrame:
    """Parse `docker events` lines (`cause` is 'event') into `event` and `docker inspect` objects into `inspect`."""
    is_event = col("cause") == "event"
    event = col("event")
    inspect = col("inspect")
    parsed = records.withColumns(
        {
            "members": parse_json_members(col("data")),
            "event": when(is_event, from_json("data", _DOCKER_EVENT_SCHEMA)),
            "inspect": when(~is_event, from_json("data", _DOCKER_INSPECT_SCHEMA)),
        }
    )
    typed_rows = {
        "event": _build_typed_row(
            DOCKER_FEEDS["event"],
            [event.Type, event.Action, event.Actor.ID],
            event.Actor.Attributes,
            event.timeNano,
        ),
        "inspect": _build_typed_row(
            DOCKER_FEEDS["inspect"],
            [col("cause"), inspect.Id],
            inspect.Name,
            inspect.Config,
            inspect.State,
        ),
    }
    return _classify_records(parsed, records, typed_rows, lit(False))


def _parse_container_status(container: Column) -> Column:
    state = container.state
    running = _build_nullable_struct(state.running, parse_time(state.running.startedAt))
    typed_state = _build_nullable_struct(
        state, state.waiting, running, state.terminated
    )
    return _build_nullable_struct(
        container, container["name"], container.image, typed_state
    )


def _build_job_row(watch_type: Column, job: Column) -> Column:
    metadata = job.metadata
    template = job.spec.template
    status = job.status
    status_fields = (
        status[name] for name in ("conditions", "active", "succeeded", "failed")
    )
    return _build_typed_row(
        KUBERNETES_FEEDS["job"],
        [watch_type, metadata.namespace, metadata["name"]],
        metadata.labels,
        parse_time(metadata.creationTimestamp),
        _build_nullable_struct(
            template, template.metadata.labels, template.spec.containers
        ),
        _build_nullable_struct(
            status,
            *status_fields,
            parse_time(status.startTime),
            parse_time(status.completionTime),
        ),
    )


def _build_pod_row(watch_type: Column, pod: Column) -> Column:
    metadata = pod.metadata
    return _build_typed_row(
        KUBERNETES_FEEDS["pod"],
        [watch_type, metadata.namespace, metadata["name"], metadata.uid],
        metadata.labels,
        metadata.ownerReferences,
        pod.spec.nodeName,
        *(
            transform(pod.status[name], _parse_container_status)
            for name in ("containerStatuses", "initContainerStatuses")
        ),
    )


def read_kubernetes(records: DataFrame) -> DataFrame:
    """Parse list results and watch events whose `resource` is 'jobs' or 'pods' into `job` or `pod`.

    Watch events that report no change to an object, such as bookmarks and errors, are marked 'skipped'.
    """
    is_listed = col("cause") == "list"
    raw_type = col("members")["type"]
    is_string = schema_of_variant(raw_type) == "STRING"
    watch_type = when(is_listed, "LISTED").when(is_string, raw_type.cast("string"))

    def parse_resource(resource: str, schema: str) -> Column:
        watch_object = from_json("data", f"object struct<{schema}>")["object"]
        return when(
            col("resource") == resource,
            when(is_listed, from_json("data", schema)).otherwise(watch_object),
        )

    parsed = records.withColumns(
        {
            "members": parse_json_members(col("data")),
            "job": parse_resource("jobs", _JOB_SCHEMA),
            "pod": parse_resource("pods", _POD_SCHEMA),
        }
    )
    typed_rows = {
        "job": _build_job_row(watch_type, col("job")),
        "pod": _build_pod_row(watch_type, col("pod")),
    }
    return _classify_records(
        parsed,
        records,
        typed_rows,
        ~is_listed & ~watch_type.isin("ADDED", "MODIFIED", "DELETED"),
    )
