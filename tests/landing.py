"""Build telemetry landing zones from Python values. All jobs, images and log lines are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from jobtrail import Telemetry
from jobtrail.sources.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table

START_TIME = datetime(2026, 4, 30, 23, tzinfo=UTC)
DOCKER_WORKER_LABELS = {"org.example.role": "worker"}
KUBERNETES_WORKER_LABELS = {"example.org/role": "worker"}


class LandingZone:
    """A telemetry directory to which files can be added while jobs read it."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = str(path)
        self.data = Telemetry(spark, self.path)
        self._numbers = count()
        for table in TABLE_SCHEMAS:
            Path(self.data.path(table)).mkdir(parents=True)

    def land(self, **tables: list) -> None:
        """Add one Parquet file to each of the named tables."""
        for table, records in tables.items():
            staging_path = Path(self.data.path(table), "_incoming")
            pq.write_table(
                make_arrow_table(records, TABLE_SCHEMAS[table]), staging_path
            )
            staging_path.rename(
                staging_path.with_name(f"{next(self._numbers):04d}.parquet")
            )


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def make_entry(
    entry_id: int, data: dict | str | None, added: float | None = None, shard: int = 0
) -> dict:
    """Build a stream entry. By default, it arrives `entry_id` seconds after `START_TIME`."""
    payload = json.dumps(data) if isinstance(data, dict) else data
    return {
        "entry_id": entry_id,
        "added_at": at(entry_id if added is None else added),
        "shard": shard,
        "data": payload,
    }


def make_status_payload(
    status: str,
    seconds: float,
    job_type: str = "plugin",
    job_id: str = "a",
    **extra_fields,
) -> dict:
    """Build a status payload."""
    return {
        "job_id": job_id,
        "job_type": job_type,
        "status": status,
        "timestamp": at(seconds).isoformat(),
        **extra_fields,
    }


def log(
    line: str,
    seconds: float,
    job_type: str = "plugin",
    job_id: str = "a",
    **extra_fields,
) -> dict:
    """Build a log payload."""
    return {
        "job_id": job_id,
        "job_type": job_type,
        "line": line,
        "timestamp": at(seconds).isoformat(),
        **extra_fields,
    }


def request(
    request_id: int,
    job_id: str,
    copy: bool | None = True,
    upload: bool | None = True,
    **body_overrides,
) -> dict:
    """Build a job request received at `START_TIME`. It is valid unless `body_overrides` makes it invalid."""
    return {
        "request_id": request_id,
        "received_at": START_TIME,
        "job_id": job_id,
        "body": json.dumps(
            {"image": "tool:1", "entrypoint": ["run"], **body_overrides}
        ),
        "requires_copy_job": copy,
        "requires_upload_job": upload,
    }


def pending(
    entry_id: int, event_type: str, times_delivered: int = 1, idle_ms: int = 30_000
) -> tuple:
    """Build a row of the pending entries table."""
    return entry_id, event_type, 0, "worker", times_delivered, idle_ms
