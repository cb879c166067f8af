"""Delivering status events to a function of your own, with retries."""

import heapq
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from jobtrail.functions.times import floor_div
from jobtrail.jobs.delivery import commit_recovery_pass
from jobtrail.jobs.loading import quarantine_invalid
from jobtrail.jobs.maintenance import record_metrics
from jobtrail.model import STATUS, SUCCEEDED, UNDEFINED
from jobtrail.operators import recovery
from jobtrail.operators.recovery import (
    ACKED,
    DEAD_LETTER,
    IGNORE_IDLE_TIME_POLICY,
    RETRY,
    RecoveryPolicy,
)
from jobtrail.scratch import materialize, create_scratch_folder
from jobtrail.skew.keyed import anti_join, union_all
from jobtrail.skew.ordered import numbered
from jobtrail.sources.payloads import (
    EVENT_FORMATS,
    MISSING,
    is_valid,
    parse_entries,
    drop_valid_payloads,
)
from jobtrail.sources.tables import Table
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner

PENDING = "pending"

# In the ledger, a handler's rows have this prefix and its name as their consumer.
CONSUMER_PREFIX = "handler:"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TIMESTAMP_COLUMNS = ("added_at", "event_time")

Batches = Iterator[pa.RecordBatch]

# Takes one event as a dict, with the number of its `deliveries` so far, and raises if it could not deal with it.
Handler = Callable[[dict], None]


@dataclass(frozen=True)
class RetryPolicy:
    """How often a handler is tried on an event, with pauses that double up to a limit."""

    tries: int = 3
    first_pause_seconds: float = 0.2
    max_pause_seconds: float = 2.0
    wave_events: int = 100_000

    def pauses(self) -> list[float]:
        """The pause ahead of each try."""
        return [
            0.0,
            *(
                min(self.first_pause_seconds * 2**n, self.max_pause_seconds)
                for n in range(self.tries - 1)
            ),
        ]


def make_consistency_handler(max_lead_seconds: float = 60) -> Handler:
    """A handler that refuses events without a job, successes with an error code, and clocks far ahead."""

    def check(event: dict) -> None:
        if not event["job_id"]:
            raise ValueError("the event names no job")
        if event["status"] == SUCCEEDED and event["exit_code"]:
            raise ValueError("a success has a non-zero exit code")
        if (event["event_time"] - event["added_at"]).total_seconds() > max_lead_seconds:
            raise ValueError("the event is dated after its arrival")

    return check


def make_defer_undefined_handler(deliveries: int = 3) -> Handler:
    """A handler that puts off 'undefined' reports until their n-th delivery, to give a real end time to arrive."""

    def check(event: dict) -> None:
        if event["status"] == UNDEFINED and event["deliveries"] < deliveries:
            raise LookupError("unavailable")

    return check


def _make_ordered_retry_task(
    handler: Handler, pauses: list[float]
) -> Callable[[Batches], Batches]:
    """A task that offers each job's events in turn. While one event pauses, its job waits and the others go on."""

    def error_of(event: dict) -> str | None:
        try:
            handler(
                event
                | {
                    name: _EPOCH + timedelta(microseconds=event[name])
                    for name in _TIMESTAMP_COLUMNS
                }
            )
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    def deliver(batches: Batches) -> Batches:
        for batch in batches:
            events, errors = (
                batch.drop_columns("problem").to_pylist(),
                batch["problem"].to_pylist(),
            )
            attempts, queues = [0] * len(events), defaultdict(deque)
            for index in (
                index for index, problem in enumerate(errors) if problem is None
            ):
                queues[events[index]["job_id"]].append(index)
            turns = sorted((0.0, job_id) for job_id in queues)
            while turns:
                due, job_id = heapq.heappop(turns)
                if (pause := due - time.monotonic()) > 0:
                    time.sleep(pause)
                index = queues[job_id].popleft()
                attempts[index] += 1
                errors[index] = error_of(events[index])
                if errors[index] and attempts[index] < len(pauses):
                    queues[job_id].appendleft(index)
                    due = time.monotonic() + pauses[attempts[index]]
                if queues[job_id]:
                    heapq.heappush(turns, (due, job_id))
            yield (
                batch.select(["entry_id", "shard", "event_id", "problem"])
                .append_column("attempts", pa.array(attempts, pa.int32()))
                .append_column("error", pa.array(errors, pa.string()))
            )

    return deliver


def call_handler(
    parsed: DataFrame, handler: Handler, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Call `handler` in the executors, and give each entry's `attempts` and last `error`, null on success.

    A job's next event is offered only after all tries of the one before. Events go out in waves, one after
    another, of at most `policy.wave_events` per job, which bounds a busy job's share of any task. Invalid
    entries never reach the handler. A lost task offers its events again, so the handler must tolerate repeats,
    which it can tell by `event_id`.
    """
    event = ["event_id", *EVENT_FORMATS[STATUS].names, "event_time", "deliveries"]
    rows = parsed.select("entry_id", "shard", "added_at", "problem", *event).fillna(
        "", ["job_id"]
    )
    placed = numbered(
        rows.withColumns({name: unix_micros(name) for name in _TIMESTAMP_COLUMNS}),
        ["job_id"],
        ["entry_id"],
    )
    placed = materialize(
        placed.withColumn("wave", floor_div(col("pos") - 1, policy.wave_events)).drop(
            "pos"
        )
    )
    schema = "entry_id bigint, shard int, event_id string, problem string, attempts int, error string"
    results = create_scratch_folder(parsed.sparkSession, "handled")
    for wave in range((placed.agg(F.max("wave")).first()[0] or 0) + 1):
        queued = placed.filter(col("wave") == wave).drop("wave").repartition("job_id")
        in_order = queued.sortWithinPartitions("job_id", "entry_id")
        handled = in_order.mapInArrow(
            _make_ordered_retry_task(handler, policy.pauses()), schema
        )
        handled.write.mode("append").parquet(results)
    return parsed.sparkSession.read.schema(schema).parquet(results)


def get_handled_entries_table(store: Warehouse, name: str) -> Table:
    """What became of each entry that was offered to the handler called `name`."""
    schema = "entry_id bigint, shard int, event_id string, outcome string, attempts int, error string"
    return store.table(f"handlers/{name}/entries", schema)


def is_claimable_by(name: str | None) -> Column:
    """Whether a ledger row is the concern of handler `name`: its own, or one that belongs to no handler."""
    consumer = col("consumer")
    return ~consumer.startswith(CONSUMER_PREFIX) | consumer.eqNullSafe(
        name and CONSUMER_PREFIX + name
    )


def deliver_to_handler(
    entries: DataFrame,
    store: Warehouse,
    name: str,
    handler: Handler,
    policy: RetryPolicy = RetryPolicy(),
    every: str | None = None,
) -> StreamingQuery:
    """Offer each status entry to `handler`, and add those that fail to the stream's pending ledger.

    Entries that are pending already are left to `redeliver_to_handler`. Those without a payload can
    never succeed and go straight to the dead letters.
    """
    is_missing = col("problem").eqNullSafe(MISSING)
    verdict = {
        "outcome": when(col("error").isNull(), ACKED)
        .when(is_missing, DEAD_LETTER)
        .otherwise(PENDING),
        "event_id": when(is_valid(), col("event_id")),
    }

    def process(store: Warehouse, parsed: DataFrame) -> None:
        ledger = store.pending(STATUS)
        offered = anti_join(
            parsed,
            ledger.lookup(parsed, ["entry_id"]).filter(is_claimable_by(name)),
            ["entry_id"],
        )
        results = call_handler(
            offered.withColumn("deliveries", lit(1)), handler, policy
        ).withColumns(verdict)
        quarantine_invalid(store, offered.filter(is_missing), STATUS)
        failed = results.filter(col("outcome") == PENDING)
        ledger.upsert(
            recovery.build_pending_rows(failed, STATUS, CONSUMER_PREFIX + name)
        )
        get_handled_entries_table(store, name).append(results)

    parsed = drop_valid_payloads(parse_entries(entries, STATUS))
    return runner.start(store, f"handler_{name}", process, every, parsed=parsed)


def redeliver_to_handler(
    entries: DataFrame,
    store: Warehouse,
    name: str,
    handler: Handler,
    now: datetime,
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """One recovery pass over the ledger rows due to a handler, with one try for each idle entry.

    Returns the rows of `recovery.reclaim` with the `error` of this try. Entries that fail again stay pending
    until they are exhausted. The pass may run while `deliver_to_handler` does.
    """
    pending = recovery.update_idle_times(
        store.pending(STATUS).read().filter(is_claimable_by(name)), now
    )
    decided = materialize(recovery.reclaim(pending, entries, STATUS, policy))
    tried = call_handler(
        decided.filter("applied").dropDuplicates(["entry_id"]),
        handler,
        RetryPolicy(tries=1),
    )
    failed = col("error").isNotNull()
    verdict = {
        "outcome": when(failed, RETRY).otherwise(col("outcome")),
        "still_pending": col("still_pending") | failed,
        "error": coalesce("error", when(col("outcome") == RETRY, col("problem"))),
    }
    errors = tried.select("entry_id", lit(True).alias("applied"), "error")
    settled = materialize(
        decided.join(errors, ["entry_id", "applied"], "left").withColumns(verdict)
    )
    commit_recovery_pass(store, settled, STATUS, now)
    return settled


def drain_to_handler(
    entries: DataFrame, store: Warehouse, name: str, handler: Handler, now: datetime
) -> DataFrame:
    """Sweep the ledger, idle or not, until nothing is due to the handler, recording the metrics around each sweep.

    Returns the rows of all passes with their `sweep_no` from 1. Every sweep raises the delivery count of
    what stays, so there is at most one more sweep than an entry may have deliveries.
    """
    sweeps: list[DataFrame] = []
    record_metrics(store, "before sweep 1")
    while not sweeps or not sweeps[-1].filter("still_pending").isEmpty():
        settled = redeliver_to_handler(
            entries, store, name, handler, now, IGNORE_IDLE_TIME_POLICY
        )
        sweeps.append(settled.withColumn("sweep_no", lit(len(sweeps) + 1)))
        record_metrics(store, f"after sweep {len(sweeps)}")
    return union_all(sweeps)
