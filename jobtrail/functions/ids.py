"""Deterministic event ids and job-to-shard assignment.

Ids are hashes of the event content, so they are stable across retries and replays.
The id functions expect the standard event columns in the input DataFrame.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, sha2, substring

from jobtrail.functions.text import or_empty
from jobtrail.functions.times import format_iso_timestamp
from jobtrail.model import NUM_SHARDS


def _digest(separator: str, *parts: Column | str) -> Column:
    return substring(sha2(concat_ws(separator, *parts), 256), 1, 24)


def status_event_id() -> Column:
    """Compute the id of a status event."""
    return _digest(
        ":", "job_id", "job_type", "status", format_iso_timestamp("event_time", " ")
    )


def log_event_id() -> Column:
    """Compute the id of a log line or end-of-log marker."""
    return _digest(
        ":",
        "job_id",
        "job_type",
        "container_name",
        "stream",
        format_iso_timestamp("event_time", " "),
        "line",
    )


def workflow_event_id() -> Column:
    """Compute the id of a workflow event. The timestamp is excluded, so a transition always has the same id."""
    return _digest(
        "|",
        "job_id",
        "current_step",
        "current_step_status",
        "workflow_status",
        or_empty("error"),
    )


def shard_of(job_id: Column | str, shards: int = NUM_SHARDS) -> Column:
    """Compute a job's shard: the first 8 bytes of the MD5 of `job_id` as an unsigned integer, modulo `shards`."""
    if shards < 1:
        raise ValueError(f"a stream needs at least one shard, not {shards}")
    leading_bytes = conv(substring(md5(job_id), 1, 16), 16, 10).cast("decimal(20, 0)")
    return (leading_bytes % shards).cast("int")


def stream_name(event_type: Column | str, shard: Column | str) -> Column:
    """Build the operator-facing name of a stream shard."""
    return concat(lit("stream:job-"), event_type, lit(":"), shard)
