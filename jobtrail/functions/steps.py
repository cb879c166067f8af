"""Step transitions and final status of a workflow run.

The expressions read a run's `requires_copy_job` and `requires_upload_job` columns.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from jobtrail.model import CLEANUP, ERRORED, FAILED, JOB_TYPES, SUCCEEDED

OPTIONAL_STEPS = {"copy": "requires_copy_job", "upload": "requires_upload_job"}


def is_required(step: str) -> Column:
    """Check whether a run requires `step`. A null site setting defaults to true."""
    return (
        coalesce(OPTIONAL_STEPS[step], lit(True))
        if step in OPTIONAL_STEPS
        else lit(True)
    )


def _first_required_step(steps: tuple[str, ...]) -> Column:
    return coalesce(*(when(is_required(step), step) for step in steps), lit(CLEANUP))


def first_step() -> Column:
    """Return the first required step of a run."""
    return _first_required_step(JOB_TYPES)


def next_step(step: str, outcome: Column) -> Column:
    """Return the step that follows `step`. After a failure, only the delete and cleanup steps run."""
    on_success = _first_required_step(JOB_TYPES[JOB_TYPES.index(step) + 1 :])
    return when(outcome == SUCCEEDED, on_success).otherwise(
        CLEANUP if step == "delete" else "delete"
    )


def final_status(statuses: Mapping[str, Column]) -> Column:
    """Return the plugin's success or error status if all other required steps succeeded, otherwise 'failed'."""
    step_checks = (
        ~is_required(step) | (statuses[step] == SUCCEEDED)
        for step in JOB_TYPES
        if step != "plugin"
    )
    plugin_status = statuses["plugin"]
    return when(
        reduce(and_, step_checks) & plugin_status.isin(SUCCEEDED, ERRORED),
        plugin_status,
    ).otherwise(FAILED)


def status_columns() -> list[Column]:
    """Build aggregates that pivot a job's statuses into one column per step, such as `copy_status`."""
    return [
        F.max(when(col("job_type") == step, col("status"))).alias(f"{step}_status")
        for step in JOB_TYPES
    ]


def implied_status() -> Column:
    """Compute `final_status` from the columns produced by `status_columns`."""
    return final_status({step: col(f"{step}_status") for step in JOB_TYPES})
