"""Derive step statuses from the Docker change feed and container snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from jobtrail.functions import naming
from jobtrail.functions.ids import status_event_id
from jobtrail.functions.statuses import (
    die_exit_code,
    docker_action_status,
    docker_state_status,
    docker_state_time,
    is_terminal,
)
from jobtrail.functions.text import command_line, non_empty, or_empty
from jobtrail.functions.times import from_epoch_nanos
from jobtrail.model import DOCKER
from jobtrail.skew.intervals import MIN_LONG
from jobtrail.skew.keyed import first_per_key, last_per_key, skew_join, union_all
from jobtrail.skew.ordered import running_last, running

LIFECYCLE_ACTIONS = ("create", "start", "die", "kill", "oom", "destroy")

# Both feeds share one sequence counter. `part` breaks ties, sorting a change before a snapshot.
CHANGE = 0
SNAPSHOT = 1

_CONTAINER_KEY = ["container_id"]
_ARRIVAL_ORDER = ["seq", "part"]


def _watched(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(
        col("config.labels")[naming.DOCKER_ROLE_LABEL] == naming.WORKER_ROLE
    )


def get_container_metadata(snapshots: DataFrame) -> DataFrame:
    """Return each worker container's name, job, step, image and command from its first snapshot."""
    name = naming.container_name("name")
    labels = col("config.labels")
    metadata = _watched(snapshots).select(
        "container_id",
        "seq",
        name.alias("container_name"),
        *naming.parse_job_id_and_type(name, labels),
        naming.job_type_from_name(name).alias("name_type"),
        naming.job_type_from_labels(labels).alias("label_type"),
        or_empty("config.image").alias("image"),
        command_line("config.cmd").alias("cmd"),
    )
    first_snapshots = first_per_key(metadata, _CONTAINER_KEY, "seq").drop("seq")
    return first_snapshots.withColumn("conflict", col("job_type") != col("name_type"))


def lifecycle_changes(events: DataFrame) -> DataFrame:
    """Return worker container lifecycle events with the derived status and the action name as `message`."""
    action = col("action")
    attributes = col("attributes")
    name = or_empty(attributes["name"])
    exit_code = die_exit_code(action, attributes["exitCode"])
    is_worker = (col("object_type") == "container") & (
        attributes[naming.DOCKER_ROLE_LABEL] == naming.WORKER_ROLE
    )
    return events.filter(is_worker & action.isin(*LIFECYCLE_ACTIONS)).select(
        "seq",
        lit(CHANGE).alias("part"),
        col("received_at").alias("added_at"),
        action.alias("cause"),
        "container_id",
        name.alias("container_name"),
        *naming.parse_job_id_and_type(name, naming.extract_type_labels(attributes)),
        docker_action_status(action, exit_code).alias("status"),
        or_empty(attributes["image"]).alias("image"),
        lit("").alias("cmd"),
        action.alias("message"),
        exit_code.alias("exit_code"),
        coalesce(from_epoch_nanos(col("time_nano")), "received_at").alias("event_time"),
    )


def needs_launch_details() -> Column:
    """Check whether to enrich a row from its container's first snapshot. Destroyed containers have no details."""
    return (col("part") == CHANGE) & (col("cause") != "destroy")


def with_launch_details(changes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fill in missing `cmd` and `image` values from `metadata`, which must have one row per `container_id`."""
    details = metadata.select("container_id", struct("image", "cmd").alias("launch"))
    launch = when(needs_launch_details(), col("launch"))
    return (
        skew_join(changes, details, _CONTAINER_KEY, "left")
        .withColumns(
            {name: coalesce(non_empty(name), launch[name]) for name in ("image", "cmd")}
        )
        .fillna("", ["image", "cmd"])
        .drop("launch")
    )


def change_statuses(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build a status event for every create, start, die, kill and oom action."""
    changes = lifecycle_changes(events).filter(col("cause") != "destroy")
    return with_launch_details(changes, get_container_metadata(snapshots)).withColumn(
        "event_id", status_event_id()
    )


def snapshot_statuses(snapshots: DataFrame) -> DataFrame:
    """Build a status event for every worker container snapshot."""
    state = col("state")
    statuses = _watched(snapshots).select(
        "seq",
        lit(SNAPSHOT).alias("part"),
        col("received_at").alias("added_at"),
        "cause",
        "container_id",
        *naming.parse_job_id_and_type(
            naming.container_name("name"), col("config.labels")
        ),
        docker_state_status(state).alias("status"),
        or_empty("config.image").alias("image"),
        command_line("config.cmd").alias("cmd"),
        or_empty(state["status"]).alias("message"),
        state["exit_code"].alias("exit_code"),
        coalesce(docker_state_time(state), "received_at").alias("event_time"),
    )
    return statuses.withColumn("event_id", status_event_id())


def _last_known_status() -> Column:
    """Return the container's status after the current row, or null for a destroy event."""
    return when(col("cause") != "destroy", col("status"))


def detect_status_drift(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return periodic snapshots whose status differs from the latest preceding change feed status."""
    periodic_snapshots = snapshot_statuses(snapshots).filter(col("cause") == "sweep")
    reported_state = when(col("cause") != "destroy", struct("status", "seq"))
    last_change = running_last(
        when(col("part") == CHANGE, struct(reported_state.alias("told")))
    )
    return (
        running(
            union_all([lifecycle_changes(events), periodic_snapshots]),
            _CONTAINER_KEY,
            _ARRIVAL_ORDER,
            feed=last_change,
        )
        .filter(
            (col("part") == SNAPSHOT)
            & ~col("status").eqNullSafe(col("feed.told.status"))
        )
        .select(
            "seq",
            "container_id",
            "job_id",
            "job_type",
            col("status").alias("snapshot_status"),
            col("feed.told.status").alias("feed_status"),
            col("feed.told.seq").alias("feed_seq"),
        )
    )


def find_unexpected_destroys(events: DataFrame) -> DataFrame:
    """Return destroy events that do not directly follow a terminal status for the same container."""
    previous = running_last(struct(_last_known_status().alias("status"))).before
    last_status = col("previous.status")
    return (
        running(lifecycle_changes(events), _CONTAINER_KEY, ["seq"], previous=previous)
        .filter((col("cause") == "destroy") & ~is_terminal(or_empty(last_status)))
        .select(
            "seq",
            "container_id",
            "container_name",
            last_status.alias("last_status"),
            col("event_time").alias("destroyed_at"),
        )
    )


def detect_status_changes(
    observations: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the status events to emit for new changes and snapshots, and the resulting state updates.

    `state` holds the last `status` per `container_id`; a null status in the updates marks a container
    for removal. A periodic snapshot is emitted only if the status changed, and a destroy event only if
    the previous status was not terminal. Every row updates the state whether or not it is emitted, so
    comparing with the previous row is sufficient.
    """
    candidates = observations.filter(
        (col("part") == CHANGE) | col("cause").isin("list", "sweep")
    )
    initial_state = state.withColumns(
        {"seq": lit(MIN_LONG), "part": lit(-1), "cause": lit("memory")}
    )
    previous = running_last(struct(_last_known_status().alias("status"))).before
    last_status = or_empty("previous.status")
    should_emit = (
        when(col("cause") == "sweep", col("status") != last_status)
        .when(col("cause") == "destroy", ~is_terminal(last_status))
        .otherwise(col("cause") != "memory")
    )
    status_events = (
        running(
            union_all([candidates, initial_state]),
            _CONTAINER_KEY,
            _ARRIVAL_ORDER,
            previous=previous,
        )
        .filter(should_emit)
        .withColumns(
            {
                "event_id": status_event_id(),
                "previous_status": lit(None).cast("string"),
                "source": lit(DOCKER),
            }
        )
    )
    state_updates = candidates.select(
        "container_id", *_ARRIVAL_ORDER, _last_known_status().alias("status")
    )
    return status_events, last_per_key(state_updates, _CONTAINER_KEY, *_ARRIVAL_ORDER)
