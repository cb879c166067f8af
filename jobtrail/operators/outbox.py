"""Build and parse outbox requests for the control plane to execute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from jobtrail.model import JOB_TYPES
from jobtrail.operators.requests import REQUEST_FIELDS

START = "start"
REMOVE = "remove"
REQUEST_KEY = ["job_id", "step", "action"]

# Maps each start request field to the steps whose requests include it.
STEPS_BY_FIELD = {
    "cpu_limit": JOB_TYPES,
    "memory_limit": JOB_TYPES,
    "input_dirs": ("copy", "plugin"),
    "output_dir": ("copy", "plugin"),
    "job_output_path": ("upload",),
    **dict.fromkeys(
        (
            "image",
            "entrypoint",
            "args",
            "type",
            "auid",
            "number_of_workers",
            "gpu_limit",
            "env",
        ),
        ("plugin",),
    ),
}


def _request_columns(
    action: str, body: Column, requested_at_col: str
) -> list[Column | str]:
    return [
        "job_id",
        "step",
        lit(action).alias("action"),
        concat("step", lit("jobs")).alias("endpoint"),
        to_json(body, {"ignoreNullFields": "true"}).alias("body"),
        col(requested_at_col).alias("requested_at"),
        col("created_at").alias("submitted_at"),
    ]


def build_start_requests(entered_steps: DataFrame) -> DataFrame:
    """Build a start request for each entered step. The JSON body includes only that step's fields."""
    fields = (
        when(col("step").isin(*steps), col(name)).alias(name)
        for name, steps in STEPS_BY_FIELD.items()
    )
    body = struct(col("job_id").alias("jid"), *fields)
    return entered_steps.withColumn("job_output_path", col("output_dir")).select(
        *_request_columns(START, body, "entered_at")
    )


def build_removal_requests(completed_runs: DataFrame) -> DataFrame:
    """Build removal requests for all four containers of each completed run. Removing a missing one is a no-op."""
    steps = completed_runs.withColumn("step", explode(lit(list(JOB_TYPES))))
    return steps.select(
        *_request_columns(REMOVE, struct(col("job_id").alias("jid")), "updated_at")
    )


def unpack_start_requests(outbox: DataFrame) -> DataFrame:
    """Parse the JSON bodies of an outbox's start requests into columns. Missing fields are null."""
    field_types = {field.name: field.type for field in REQUEST_FIELDS}
    schema = ", ".join(
        f"{name} {field_types.get(name, 'string')}" for name in STEPS_BY_FIELD
    )
    return (
        outbox.filter(col("action") == START)
        .withColumn("body", from_json("body", schema))
        .select("job_id", "step", "endpoint", "body.*")
    )
