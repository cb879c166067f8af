"""Expressions that map Docker container and Kubernetes Job states to step statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, exists, lit, regexp_extract, when

from jobtrail.functions.times import parse_time
from jobtrail.model import (
    CONFIRMED_PREFIX,
    ERRORED,
    FAILURE_STATUSES,
    NOT_STARTED,
    STARTED,
    SUCCEEDED,
    TERMINAL_STATUSES,
    UNDEFINED,
)

# Docker's sentinel value for a timestamp that has not been set yet.
DOCKER_ZERO_TIME = "0001-01-01T00:00:00Z"


def is_terminal(status: Column) -> Column:
    """Check whether a step status is terminal."""
    return status.isin(*TERMINAL_STATUSES)


def is_failure(status: Column) -> Column:
    """Check whether a step status is a terminal failure."""
    return status.isin(*FAILURE_STATUSES)


def is_confirmation(status: Column) -> Column:
    """Check whether a status is a confirmation of an earlier terminal status."""
    return status.startswith(CONFIRMED_PREFIX)


def confirmed_status(status: Column) -> Column:
    """Return the confirmation for a terminal status, or null for a non-terminal status."""
    return when(is_terminal(status), concat(lit(CONFIRMED_PREFIX), status))


def _exit_status(exit_code: Column) -> Column:
    return when(exit_code == 0, SUCCEEDED).otherwise(ERRORED)


def die_exit_code(action: Column, raw_exit_code: Column) -> Column:
    """Parse the exit code of a 'die' action, returning -1 if parsing fails and null for other actions."""
    exit_code = regexp_extract(
        raw_exit_code, r"(?U)\A\s*([+-]?[0-9]+)\s*\z", 1
    ).try_cast("int")
    return when(action == "die", coalesce(exit_code, lit(-1)))


def docker_action_status(action: Column, exit_code: Column) -> Column:
    """Map a Docker lifecycle action to a step status, or null if the action does not imply one."""
    return (
        when(action == "create", NOT_STARTED)
        .when(action == "start", STARTED)
        .when(action == "die", _exit_status(exit_code))
        .when(action.isin("kill", "oom"), ERRORED)
        .when(action == "destroy", UNDEFINED)
    )


def docker_state_status(state: Column) -> Column:
    """Map an inspected container's state to a step status."""
    return (
        when(state["running"] | state["paused"], STARTED)
        .when(state["status"] == "created", NOT_STARTED)
        .when(state["oom_killed"] | state["dead"], ERRORED)
        .when(state["status"] == "exited", _exit_status(state["exit_code"]))
        .otherwise(UNDEFINED)
    )


def docker_state_time(state: Column) -> Column:
    """Return an inspected container's finish time, or its start time if unfinished; null if parsing fails."""
    finished_at = state["finished_at"]
    return parse_time(
        when(finished_at == DOCKER_ZERO_TIME, state["started_at"]).otherwise(
            finished_at
        )
    )


def kubernetes_job_status(state: Column) -> Column:
    """Map a Job's state to a step status. All-null counters indicate a new Job; zero counters are inconclusive."""
    has_failed = exists(
        state["conditions"],
        lambda cond: (cond["type"] == "Failed") & (cond["status"] == "True"),
    )
    is_new = coalesce(state["active"], state["succeeded"], state["failed"]).isNull()
    return (
        when(has_failed, ERRORED)
        .when(
            state["completion_time"].isNotNull() & (state["succeeded"] != 0), SUCCEEDED
        )
        .when((state["active"] != 0) | is_new, STARTED)
        .otherwise(UNDEFINED)
    )
