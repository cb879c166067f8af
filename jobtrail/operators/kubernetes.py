"""Derive step statuses, exit codes and log triggers from the Kubernetes Job and pod feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    try_add,
    when,
)

from jobtrail.functions import naming
from jobtrail.functions.ids import status_event_id
from jobtrail.functions.statuses import is_terminal, kubernetes_job_status
from jobtrail.functions.text import command_line, non_empty, or_empty
from jobtrail.model import ERRORED, KUBERNETES, SUCCEEDED
from jobtrail.scratch import materialize
from jobtrail.skew.intervals import MAX_LONG, MIN_LONG, min_over_covering_intervals
from jobtrail.skew.keyed import first_per_key, last_per_key, union_all
from jobtrail.skew.ordered import KeyOrder, running_last, running, total

JOB_NAME_LABEL = "job-name"

LISTED = "LISTED"
DELETED = "DELETED"
CHANGED = ("ADDED", "MODIFIED")
PRESENT = (LISTED, *CHANGED)

# Waiting reasons that a container cannot recover from without intervention.
BLOCKING_REASONS = (
    "ImagePullBackOff",
    "ErrImagePull",
    "InvalidImageName",
    "CreateContainerConfigError",
    "CreateContainerError",
)

# Both feeds share one sequence counter. `part` breaks ties on `seq`, sorting Job rows before pod rows.
JOB = 0
POD = 1

_JOB_NAME = ["job_name"]
_ARRIVAL = ["seq", "part"]


def filter_worker_rows(feed: DataFrame, namespace: str) -> DataFrame:
    """Filter a Job or pod feed to the workers in `namespace`. The operators below expect filtered input."""
    is_worker = col("labels")[naming.KUBERNETES_ROLE_LABEL] == naming.WORKER_ROLE
    return feed.filter((col("namespace") == namespace) & is_worker)


def _first_exit_code(containers: Column) -> Column:
    return get(array_compact(containers["state"]["terminated"]["exit_code"]), 0)


def _owning_jobs() -> Column:
    return F.filter("owners", lambda owner: owner["kind"] == "Job")["name"]


def _all_containers() -> Column:
    return concat(
        coalesce("container_statuses", array()),
        coalesce("init_container_statuses", array()),
    )


def main_container_state() -> Column:
    """Return the state of a pod's first container."""
    return get("container_statuses", 0)["state"]


def blocked_container() -> Column:
    """Return the first container blocking startup of an added or modified Job-owned pod, or null if none."""
    blocked = F.filter(
        _all_containers(),
        lambda status: status["state"]["waiting"]["reason"].isin(*BLOCKING_REASONS),
    )
    return when(
        col("watch_type").isin(*CHANGED) & (array_size(_owning_jobs()) > 0),
        get(blocked, 0),
    )


def job_observations(jobs: DataFrame) -> DataFrame:
    """Return one row per Job list, add, modify or delete event, with the status from the Job object."""
    container = get("template.containers", 0)
    labels = naming.merge_type_labels(col("labels"), col("template.labels"))
    return jobs.filter(col("watch_type").isin(*PRESENT, DELETED)).select(
        "seq",
        lit(JOB).alias("part"),
        col("received_at").alias("added_at"),
        "watch_type",
        col("name").alias("job_name"),
        *naming.parse_job_id_and_type(col("name"), labels),
        kubernetes_job_status(col("status")).alias("status"),
        or_empty(container["image"]).alias("image"),
        command_line(container["command"]).alias("cmd"),
        lit("").alias("message"),
        coalesce(
            "status.completion_time", "status.start_time", "created_at", "received_at"
        ).alias("event_time"),
    )


def job_statuses(jobs: DataFrame) -> DataFrame:
    """Build a status event for every Job observation except deletions."""
    return (
        job_observations(jobs)
        .filter(col("watch_type") != DELETED)
        .withColumn("event_id", status_event_id())
    )


def pod_failures(pods: DataFrame) -> DataFrame:
    """Build a failure record for every pod row with an image or configuration error."""
    job_name = or_empty(get(_owning_jobs(), 0))
    reason = col("blocked.state.waiting.reason")
    detail = coalesce(
        non_empty("blocked.state.waiting.message"), concat(lit("pod "), reason)
    )
    return (
        pods.withColumn("blocked", blocked_container())
        .filter(col("blocked").isNotNull())
        .select(
            "seq",
            lit(POD).alias("part"),
            col("received_at").alias("added_at"),
            job_name.alias("job_name"),
            *naming.parse_job_id_and_type(job_name, col("labels")),
            lit(ERRORED).alias("status"),
            or_empty("blocked.image").alias("image"),
            lit("").alias("cmd"),
            reason.alias("reason"),
            concat(reason, lit(": "), detail).alias("message"),
            _first_exit_code(_all_containers()).alias("exit_code"),
            col("received_at").alias("event_time"),
        )
    )


def pod_versions(pods: DataFrame) -> DataFrame:
    """Extract the Job name and exit code from each pod row. The exit code is null for deleted pods."""
    return pods.select(
        col("name").alias("pod_name"),
        "seq",
        col("labels")[JOB_NAME_LABEL].alias("job_name"),
        when(
            col("watch_type") != DELETED, _first_exit_code(col("container_statuses"))
        ).alias("exit_code"),
    )


def with_exit_codes(
    observations: DataFrame, versions: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Add `pod_name` and `exit_code` from the Job's first exited pod, by name, as of each observation.

    A pod version is valid from its own `seq` (exclusive) up to the `seq` of the pod's next row.
    Observations that do not match the `wanted` predicate get nulls.
    """
    next_seq = running_last(col("seq")).before
    exit_intervals = (
        running(versions, ["pod_name"], ["seq"], descending=True, until=next_seq)
        .filter(col("exit_code").isNotNull() & col("job_name").isNotNull())
        .withColumn("exit", struct("pod_name", "exit_code"))
    )
    probes = observations if wanted is None else observations.filter(wanted)
    end_seq = coalesce("until", lit(MAX_LONG))
    matches = min_over_covering_intervals(
        probes,
        exit_intervals,
        _JOB_NAME,
        "seq",
        try_add("seq", lit(1)),
        end_seq,
        "exit",
    )
    return observations.join(matches.select("seq", "exit.*"), "seq", "left")


def status_changes(
    observations: DataFrame, failures: DataFrame, versions: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the status events to emit for new Job observations and pod failures, and the updated state.

    `state` holds, per `job_name`, the last `status` and whether a pod failure was emitted. In the
    returned state, status '' marks Jobs to evict. An added or modified Job is emitted only if its
    status changed. A pod failure is emitted once per Job lifecycle, unless the Job has finished.
    """
    is_deletion = col("watch_type").eqNullSafe(DELETED)
    observations = with_exit_codes(
        observations, versions, wanted=is_terminal(col("status")) & ~is_deletion
    )
    prior_state = state.withColumns({"seq": lit(MIN_LONG), "part": lit(-1)})
    order = KeyOrder(
        materialize(union_all([observations, failures, prior_state])),
        _JOB_NAME,
        _ARRIVAL,
    )

    is_failure = col("part") == POD
    row_status = when(is_deletion, "").otherwise(col("status"))
    rows = order.scan(
        order.rows, job_status=running_last(when(~is_failure, row_status))
    )

    is_eligible_failure = is_failure & ~or_empty("job_status").isin(SUCCEEDED, ERRORED)
    sent_flag = (
        when(is_eligible_failure, True)
        .when(is_deletion, False)
        .otherwise(col("failure_sent"))
    )
    rows = order.scan(
        rows,
        sent_before=running_last(sent_flag).before,
        sent_after=running_last(sent_flag),
    )

    is_first_failure = is_eligible_failure & ~col("sent_before").eqNullSafe(True)
    rows = materialize(
        order.scan(
            rows.filter(~is_failure | is_first_failure),
            known=running_last(row_status).before,
        )
    )

    is_change = col("watch_type").isin(*CHANGED)
    has_new_status = is_change & (col("status") != or_empty("known"))
    events = rows.filter(
        is_failure | (col("watch_type") == LISTED) | has_new_status
    ).withColumns(
        {
            "event_id": status_event_id(),
            "previous_status": when(is_change, non_empty("known")),
            "source": lit(KUBERNETES),
        }
    )
    updates = rows.select(
        "job_name",
        *_ARRIVAL,
        row_status.alias("status"),
        col("sent_after").alias("failure_sent"),
    )
    return events, last_per_key(updates, _JOB_NAME, *_ARRIVAL)


def _has_started() -> Column:
    state = main_container_state()
    return col("watch_type").isin(*PRESENT) & (
        state["running"].isNotNull() | state["terminated"].isNotNull()
    )


def _log_owner() -> Column:
    """Return the name a pod's log is stored under: the owning Job's name, falling back to the pod name."""
    return coalesce(get(F.filter(_owning_jobs(), lambda name: name != ""), 0), "name")


def log_triggers(pods: DataFrame) -> DataFrame:
    """Return the first row with a started main container for each lifecycle of a pod name."""
    rows = pods.select(
        "name",
        "seq",
        "uid",
        "received_at",
        _log_owner().alias("container_name"),
        _has_started().alias("started"),
        (col("watch_type") == DELETED).cast("int").alias("deleted"),
    ).filter(col("started") | (col("deleted") == 1))
    started = (
        running(rows, ["name"], ["seq"], deletions=total(col("deleted")))
        .filter("started")
        .withColumn("life", (col("deletions") + 1).cast("int"))
        .select("name", "life", "seq", "uid", "received_at", "container_name")
    )
    return first_per_key(started, ["name", "life"], "seq")


def started_pods(pods: DataFrame) -> DataFrame:
    """Filter to rows where the pod has started, keeping only the columns that `identities` needs."""
    started = pods.filter(_has_started())
    return started.select(
        "uid", "seq", "watch_type", "name", "labels", "owners", "container_statuses"
    )


def identities(pods: DataFrame) -> DataFrame:
    """Return the log owner, job and step of every started pod, keyed by `uid`."""
    pod_metadata = started_pods(pods).select(
        "uid",
        "seq",
        _log_owner().alias("container_name"),
        *naming.parse_job_id_and_type(_log_owner(), col("labels")),
    )
    return first_per_key(pod_metadata, ["uid"], "seq").drop("seq")
