"""Retry and dead-letter handling for entries that were delivered but never acknowledged."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, when

from jobtrail.functions.ids import stream_name
from jobtrail.functions.text import or_empty
from jobtrail.functions.times import floor_div, micros_between
from jobtrail.model import LOGS, MAX_DELIVERIES, MIN_IDLE_MS, STATUS
from jobtrail.skew.intervals import MIN_LONG
from jobtrail.skew.keyed import top_per_key
from jobtrail.sources.payloads import MALFORMED, MISSING, is_valid, parse_entries

# Dead-letter reasons.
NO_PAYLOAD = "missing data field"
EXHAUSTED = "max_deliveries_exceeded"
NOT_JSON = "payload is not a JSON object"
SCHEMA_MISMATCH = "payload does not fit the event schema"

# Outcomes of a recovery pass.
WAIT = "wait"
RETRY = "retry"
DROPPED = "dropped"
DEAD_LETTER = "dead_letter"
ACKED = "acked"
DISCARDED = "discarded"
MARKED = "marked"
INDEXED = "indexed"


@dataclass(frozen=True)
class RecoveryPolicy:
    """Idle threshold and delivery limit for reclaiming pending entries from their consumers.

    If `keep_dead_letters` is false, entries that reach the delivery limit are dropped.
    """

    min_idle_ms: int = MIN_IDLE_MS
    max_deliveries: int = MAX_DELIVERIES
    keep_dead_letters: bool = True

    def is_idle(self) -> Column:
        return col("idle_ms") >= self.min_idle_ms

    def is_exhausted(self) -> Column:
        return col("times_delivered") >= self.max_deliveries

    @property
    def given_up(self) -> str:
        return DEAD_LETTER if self.keep_dead_letters else DROPPED


IGNORE_IDLE_TIME_POLICY = RecoveryPolicy(min_idle_ms=MIN_LONG)


def as_dead_letters(
    parsed: DataFrame, event_type: str, reason: Column, dead_at: Column
) -> DataFrame:
    """Convert parsed entries to dead-letter rows, marking valid entries as replayable."""
    return parsed.select(
        col("entry_id").alias("origin_id"),
        stream_name(lit(event_type), "shard").alias("origin_stream"),
        reason.alias("reason"),
        or_empty("data").alias("data"),
        is_valid().alias("replayable"),
        dead_at.alias("dead_at"),
        "added_at",
    )


def invalid_as_dead_letters(parsed: DataFrame, event_type: str) -> DataFrame:
    """Convert invalid parsed entries to dead-letter rows, using the arrival time as `dead_at`."""
    problem = col("problem")
    reason = (
        when(problem == MISSING, NO_PAYLOAD)
        .when(problem == MALFORMED, NOT_JSON)
        .otherwise(SCHEMA_MISMATCH)
    )
    return as_dead_letters(
        parsed.filter(~is_valid()), event_type, reason, col("added_at")
    )


def due_for_quarantine(
    entries: DataFrame,
    pending: DataFrame,
    event_type: str,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Return the stream entries to quarantine, each with its `reason`.

    Only status entries are quarantined for a missing payload; log entries without one are dropped.
    """
    exhausted_pending = pending.filter(
        (col("event_type") == event_type) & policy.is_idle() & policy.is_exhausted()
    )
    is_missing_payload = col("data").isNull() & lit(event_type == STATUS)
    exhausted_entries = entries.filter(~is_missing_payload).join(
        exhausted_pending.select("entry_id"), "entry_id"
    )
    empty_entries = entries.filter(is_missing_payload).withColumn(
        "reason", lit(NO_PAYLOAD)
    )
    return exhausted_entries.withColumn("reason", lit(EXHAUSTED)).unionByName(
        empty_entries
    )


def update_idle_times(ledger: DataFrame, now: datetime) -> DataFrame:
    """Add the time elapsed between `as_of` and `now` to the idle time of each stored ledger row."""
    elapsed_ms = floor_div(micros_between("as_of", lit(now)), 1000)
    return ledger.withColumn("idle_ms", col("idle_ms") + elapsed_ms).drop("as_of")


def select_sweep_batch(
    pending: DataFrame, batch_size: int = 50, policy: RecoveryPolicy = RecoveryPolicy()
) -> DataFrame:
    """Select the oldest `batch_size` idle entries per shard, with their action and the shard's idle backlog."""
    shard_key = ["event_type", "shard"]
    idle_entries = pending.filter(policy.is_idle())
    backlog = idle_entries.groupBy(*shard_key).agg(count("*").alias("backlog"))
    action = when(policy.is_exhausted(), policy.given_up).otherwise("redeliver")
    return (
        top_per_key(idle_entries, shard_key, ["entry_id"], batch_size)
        .join(backlog, shard_key)
        .select(
            "event_type",
            "entry_id",
            "shard",
            "pos",
            "consumer",
            action.alias("action"),
            "backlog",
        )
    )


def _with_entries(pending: DataFrame, entries: DataFrame, event_type: str) -> DataFrame:
    """Left join one stream's pending rows to their entries, parsing only the pending entries.

    `shard` comes from the entry and `ledger_shard` from the pending row. `added_at` is null if the
    entry no longer exists.
    """
    ledger = pending.filter(col("event_type") == event_type).withColumnRenamed(
        "shard", "ledger_shard"
    )
    matched_entries = entries.join(ledger.select("entry_id"), "entry_id")
    return parse_entries(ledger.join(matched_entries, "entry_id", "left"), event_type)


def reclaim(
    pending: DataFrame,
    entries: DataFrame,
    event_type: str,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Run one recovery pass, adding `outcome`, `deliveries` and `still_pending` to each pending row.

    `applied` marks valid entries that are redelivered. An invalid status entry stays pending until
    it reaches the delivery limit, so that it is quarantined; an invalid log entry is discarded.
    """
    if event_type == LOGS:
        redelivery_outcome = (
            when(~is_valid(), DISCARDED).when(col("eos"), MARKED).otherwise(INDEXED)
        )
    else:
        redelivery_outcome = when(is_valid(), ACKED).otherwise(RETRY)
    skip_outcome = (
        when(~policy.is_idle(), WAIT)
        .when(col("added_at").isNull(), DROPPED)
        .when(policy.is_exhausted(), policy.given_up)
    )
    outcomes = _with_entries(pending, entries, event_type).withColumns(
        {
            "outcome": coalesce(skip_outcome, redelivery_outcome),
            "deliveries": col("times_delivered") + skip_outcome.isNull().cast("int"),
            "applied": skip_outcome.isNull() & is_valid(),
        }
    )
    return outcomes.withColumn("still_pending", col("outcome").isin(WAIT, RETRY))


def build_pending_rows(entries: DataFrame, event_type: str, consumer: str) -> DataFrame:
    """Build ledger rows for entries whose first delivery has just failed."""
    initial_values = {
        "event_type": event_type,
        "consumer": consumer,
        "times_delivered": 1,
        "idle_ms": 0,
    }
    rows = entries.withColumns(
        {name: lit(value) for name, value in initial_values.items()}
    )
    return rows.withColumn("as_of", current_timestamp())


def update_ledger(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Return the updated ledger rows after a recovery pass at `now`. A retry resets an entry's idle time."""
    return outcomes.withColumns(
        {
            "shard": col("ledger_shard"),
            "times_delivered": col("deliveries"),
            "idle_ms": when(col("outcome") == RETRY, 0).otherwise(col("idle_ms")),
            "as_of": lit(now),
        }
    )


def drain(
    pending: DataFrame,
    entries: DataFrame,
    event_type: str,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Compute the final outcome and number of `passes` of repeating `reclaim`, ignoring idle time.

    Only invalid status entries stay pending after a pass, until they reach the delivery limit. Their
    pass count can be derived from the delivery count, so a single pass over the data is enough.
    """
    attempts = col("times_delivered")
    is_missing = col("added_at").isNull()
    is_delivered = ~is_missing & ~policy.is_exhausted()
    is_poison = is_delivered & ~is_valid() & lit(event_type == STATUS)
    return _with_entries(pending, entries, event_type).withColumns(
        {
            "outcome": when(is_missing, DROPPED)
            .when(policy.is_exhausted() | is_poison, policy.given_up)
            .when(is_valid(), ACKED)
            .otherwise(DISCARDED),
            "passes": when(is_poison, policy.max_deliveries - attempts + 1).otherwise(
                1
            ),
            "deliveries": when(is_poison, policy.max_deliveries).otherwise(
                attempts + is_delivered.cast("int")
            ),
            "applied": is_delivered & is_valid(),
            "still_pending": lit(False),
        }
    )
