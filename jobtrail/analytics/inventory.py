"""Inventory of existing containers and Kubernetes Jobs, and detection of those missed by cleanup."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when

from jobtrail.functions.statuses import is_terminal
from jobtrail.functions.times import HOUR, micros_between
from jobtrail.model import DOCKER, KUBERNETES
from jobtrail.operators.kubernetes import DELETED, LISTED
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import STEP_KEY, skew_join


def _latest_observation(is_removal: Column) -> Column:
    return F.max(
        when(~is_removal, struct("seq", *STEP_KEY, "status", "added_at"))
    ).alias("last")


def get_existing_containers(changes: DataFrame) -> DataFrame:
    """Return the latest `docker.lifecycle_changes` row for each container that was never destroyed."""
    is_removal = col("cause") == "destroy"
    return (
        changes.groupBy(col("container_id").alias("container"))
        .agg(_latest_observation(is_removal), bool_or(is_removal).alias("removed"))
        .filter("NOT removed")
        .select(lit(DOCKER).alias("source"), "container", "last.*")
    )


def get_existing_jobs(observations: DataFrame) -> DataFrame:
    """Return the latest `kubernetes.job_observations` row for each existing Job.

    A late modification event does not restore a deleted Job.
    """
    is_removal = col("watch_type") == DELETED
    is_creation = col("watch_type").isin("ADDED", LISTED)
    return (
        observations.groupBy(col("job_name").alias("container"))
        .agg(
            _latest_observation(is_removal),
            F.max(when(is_removal, col("seq"))).alias("removed"),
            F.max(when(is_creation, col("seq"))).alias("born"),
        )
        .filter("removed IS NULL OR born > removed")
        .select(lit(KUBERNETES).alias("source"), "container", "last.*")
    )


def flag_leaked_containers(
    containers: DataFrame, now: datetime, grace_us: int = HOUR
) -> DataFrame:
    """Add `idle_us` and `leaked`, true when all of a job's containers are terminal and idle past the grace period."""
    job_key = ["source", "job_id"]
    with_idle_time = materialize(
        containers.withColumn("idle_us", micros_between("added_at", lit(now)))
    )
    is_expired = is_terminal(col("status")) & (col("idle_us") > grace_us)
    leak_flags = with_idle_time.groupBy(*job_key).agg(
        bool_and(is_expired).alias("leaked")
    )
    return skew_join(with_idle_time, leak_flags, job_key).select(
        "source", "container", *STEP_KEY, "status", "idle_us", "leaked"
    )
