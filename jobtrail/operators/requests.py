"""Validate job submissions and create workflow runs from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from jobtrail.functions.steps import OPTIONAL_STEPS, first_step, is_required
from jobtrail.model import RUNNING
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import first_per_key, skew_join
from jobtrail.sources.payloads import STRING_ARRAY_TYPE, Field, parse_objects

# Request body schema, with defaults for missing fields. Limits are in millicores and MB.
REQUEST_FIELDS = (
    Field("image", required=True),
    Field("entrypoint", STRING_ARRAY_TYPE, required=True),
    Field("type", default="ds"),
    Field("input_dirs", default=""),
    Field("output_dir", default=""),
    Field("args", STRING_ARRAY_TYPE),
    Field("cpu_limit", "int", default=1000),
    Field("memory_limit", "int", default=300),
    Field("gpu_limit", "int", default=0),
    Field("number_of_workers", "int", default=1),
    Field("env", STRING_ARRAY_TYPE),
    Field("auid", default="cube"),
)
SITE_SETTINGS = list(OPTIONAL_STEPS.values())


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the body into columns and add `bad_fields`: '' if valid, 'body' if it is not a JSON object."""
    settings = {column: is_required(step) for step, column in OPTIONAL_STEPS.items()}
    parsed = parse_objects(requests, "body", REQUEST_FIELDS)
    return parsed.withColumns(
        {"bad_fields": coalesce("bad_fields", lit("body")), **settings}
    )


def get_accepted_requests(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return each job's first valid request, with `request_id`, `created_at` and the given columns."""
    valid_requests = parsed.filter(col("bad_fields") == "")
    candidates = valid_requests.select(
        "job_id", "request_id", col("received_at").alias("created_at"), *columns
    )
    return first_per_key(candidates, ["job_id"], "request_id")


def parse_accepted_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Parse raw requests and return the first valid one for each job."""
    return get_accepted_requests(parse_requests(requests), *columns)


def initialize_workflows(parsed: DataFrame) -> DataFrame:
    """Create a job_workflow row for each accepted request, initialized to its first step."""
    return get_accepted_requests(
        parsed, *SITE_SETTINGS, *(field.name for field in REQUEST_FIELDS)
    ).withColumns(
        {
            "current_step": first_step(),
            "status": lit(RUNNING),
            "updated_at": col("created_at"),
            "last_pos": lit(1),
        }
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Classify each request as 'started', 'already_started' or 'rejected', and add its job's `run_request_id`."""
    parsed = materialize(
        parse_requests(requests).select("request_id", "job_id", "bad_fields")
    )
    is_valid = col("bad_fields") == ""
    accepted_ids = (
        parsed.filter(is_valid)
        .groupBy("job_id")
        .agg(F.min("request_id").alias("run_request_id"))
    )
    outcome = (
        when(~is_valid, "rejected")
        .when(col("request_id") == col("run_request_id"), "started")
        .otherwise("already_started")
    )
    return skew_join(parsed, accepted_ids, ["job_id"], "left").select(
        "request_id", "job_id", outcome.alias("outcome"), "bad_fields", "run_request_id"
    )
