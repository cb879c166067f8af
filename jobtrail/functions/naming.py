"""Expressions that derive the job id and job type from the name and labels of a container or Kubernetes Job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    ltrim,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    when,
)

from jobtrail.functions.text import non_empty, or_empty
from jobtrail.model import JOB_TYPES

# Labels that the control plane sets on the containers and Jobs it starts.
DOCKER_LABEL_PREFIX = "org.example."
DOCKER_ROLE_LABEL = "org.example.role"
KUBERNETES_ROLE_LABEL = "example.org/role"
WORKER_ROLE = "worker"
TYPE_LABELS = ("org.example.job_type", "example.org/job-type")

_STEP_SUFFIX = r"-(copy|upload|delete)\z"


def container_name(name: Column | str) -> Column:
    """Strip leading slashes from a Docker container name, returning '' for null."""
    return ltrim(or_empty(name), lit("/"))


def job_type_from_name(name: Column) -> Column:
    """Extract the job type from the name's suffix, defaulting to 'plugin', which has no suffix."""
    return coalesce(non_empty(regexp_extract(name, _STEP_SUFFIX, 1)), lit("plugin"))


def job_type_from_labels(labels: Column) -> Column:
    """Return the first non-empty type label, or null if it is not a known job type."""
    label_value = coalesce(*(non_empty(labels[key]) for key in TYPE_LABELS))
    return when(label_value.isin(*JOB_TYPES), label_value)


def parse_job_id_and_type(name: Column, labels: Column) -> tuple[Column, Column]:
    """Return `job_id` and `job_type` columns. Labels take precedence over the suffix, which is always stripped."""
    return (
        regexp_replace(name, _STEP_SUFFIX, "").alias("job_id"),
        coalesce(job_type_from_labels(labels), job_type_from_name(name)).alias(
            "job_type"
        ),
    )


def extract_type_labels(attributes: Column) -> Column:
    """Extract the type labels from a Docker event's attributes, which mix labels with other metadata."""
    keys = [key for key in TYPE_LABELS if key.startswith(DOCKER_LABEL_PREFIX)]
    return map_from_arrays(lit(keys), array(*(attributes[key] for key in keys)))


def merge_type_labels(base: Column, overrides: Column) -> Column:
    """Merge the type labels of two maps. Non-null values in `overrides` take precedence, even if empty."""
    values = (coalesce(overrides[key], base[key]) for key in TYPE_LABELS)
    return map_from_arrays(lit(list(TYPE_LABELS)), array(*values))
