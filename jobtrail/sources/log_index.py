"""Log line storage, partitioned by date and sorted by job and event time within each partition."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtrail.functions.times import utc_day
from jobtrail.skew.keyed import semi_join
from jobtrail.sources.folders import Folder
from jobtrail.sources.tables import Commit, Table

_SCHEMA = """
    entry_id bigint, event_id string, job_id string, job_type string, container_name string,
    stream string, line string, event_time timestamp, log_date date"""
_EXPIRY_LABEL_PREFIX = "expire-"


class LogIndex(Table):
    """A log table laid out for partition pruning by date and row group skipping by job."""

    def __init__(self, spark: SparkSession, path: str, batch: str | None = None):
        super().__init__(
            spark,
            path,
            _SCHEMA,
            batch,
            ["log_date"],
            ["job_id", "event_time", "entry_id"],
        )

    def add(self, events: DataFrame) -> None:
        """Append log lines, skipping end-of-log markers and entries that are already stored."""
        lines = events.filter(~col("eos")).withColumn("log_date", utc_day("event_time"))
        self.append_absent(lines, ["entry_id"], rising="entry_id")

    def read(self) -> DataFrame:
        """Return all unexpired log lines."""
        commits = self._commits()
        lines = self._scan(commits)
        if expiry := _get_latest_expiry_commit(commits):
            lines = lines.filter(
                (col("commit") >= str(expiry))
                | (col("log_date") > _parse_expiry_date(expiry))
            )
        return lines.drop("commit")

    def lookup(self, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the unexpired log lines that match `keys_df` on `join_keys`."""
        return semi_join(self.read(), keys_df, join_keys)

    def of_job(self, job_id: str) -> DataFrame:
        """Return the log lines for one job."""
        return self.read().filter(col("job_id") == job_id)

    def expire(self, cutoff: datetime) -> DataFrame:
        """Remove and return the log lines older than `cutoff`.

        Partitions up to and including the cutoff date are retired, and the unexpired rows of the
        last one are rewritten in the same commit. Later partitions are unaffected.
        """
        with self._lock:
            snapshot, cutoff_date = self._published(), cutoff.astimezone(UTC).date()
            if previous_expiry := _get_latest_expiry_commit(self._commits()):
                cutoff_date = max(cutoff_date, _parse_expiry_date(previous_expiry))
            affected = self.read().filter(col("log_date") <= cutoff_date)
            is_expired = col("event_time") < lit(cutoff)
            if not affected.filter(is_expired).isEmpty():
                self._publish(
                    self._arranged(affected.filter(~is_expired)),
                    f"{_EXPIRY_LABEL_PREFIX}{cutoff_date}",
                    snapshot,
                )
        return affected.filter(is_expired)

    def retired_folders(self) -> list[str]:
        """List the directories of compacted commits and expired date partitions."""
        retired = super().retired_folders()
        commits = self._commits()
        if expiry := _get_latest_expiry_commit(commits):
            for folder in map(self._folder_of, commits[: commits.index(expiry)]):
                partitions = sorted(Folder(self.spark, folder).names())
                retired += [
                    f"{folder}/{name}"
                    for name in partitions
                    if "log_date=" < name <= f"log_date={_parse_expiry_date(expiry)}"
                ]
        return retired

    def _clashes(self, commit: Commit, other: Commit) -> bool:
        return _get_latest_expiry_commit(
            [commit, other]
        ) is not None or super()._clashes(commit, other)

    def _compactable(self, commits: list[Commit]) -> list[Commit]:
        expiry = _get_latest_expiry_commit(commits)
        return commits[commits.index(expiry) + 1 :] if expiry else commits


def _get_latest_expiry_commit(commits: list[Commit]) -> Commit | None:
    return max(
        (commit for commit in commits if commit.label.startswith(_EXPIRY_LABEL_PREFIX)),
        default=None,
    )


def _parse_expiry_date(expiry: Commit) -> date:
    return date.fromisoformat(expiry.label.removeprefix(_EXPIRY_LABEL_PREFIX))
