"""Buffer rows until the rows they depend on from another feed have had time to arrive.

A runtime's feeds land as separate files, so a batch may contain one feed's rows without the other's. Some rows
never arrive: a feed may be idle, or a container never inspected. Buffering therefore ends at a deadline set by
`advance_deadline` or, in a continuously running job, when the feeds have advanced by more than `patience_seconds`.
Without either, results do not depend on how the feeds are split into batches.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from jobtrail.concurrency import map_concurrently
from jobtrail.functions.times import SECOND
from jobtrail.skew.keyed import union_all
from jobtrail.sources.folders import Folder
from jobtrail.sources.tables import StreamableTable, Table
from jobtrail.sources.warehouse import Warehouse

END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)

_BUFFER_PATH = "forwarder/held"


def get_deadlines_table(store: Warehouse) -> StreamableTable:
    """Return the table of timestamps up to which the feeds were declared complete."""
    return store.followed_table("forwarder/deadlines", "until timestamp")


def advance_deadline(store: Warehouse, deadline: datetime = END_OF_TIME) -> None:
    """Make the forwarders' next batch release the rows that arrived up to `deadline` (all rows by default)."""
    get_deadlines_table(store).append(
        store.spark.range(1, numPartitions=1).select(lit(deadline).alias("until"))
    )


def release_overdue(store: Warehouse, patience_seconds: float) -> None:
    """Call `advance_deadline` if any buffered row has timed out by wall-clock time."""
    deadline = datetime.now(UTC) - timedelta(seconds=patience_seconds)
    buffer_names = Folder(store.spark, store.path(_BUFFER_PATH)).names()
    buffered_dfs = [
        store.table(f"{_BUFFER_PATH}/{name}", "added_at timestamp").read()
        for name in buffer_names
    ]
    if (
        buffered_dfs
        and not union_all(buffered_dfs)
        .filter(col("added_at") <= lit(deadline))
        .isEmpty()
    ):
        advance_deadline(store, deadline)


def is_overdue(
    feeds: Mapping[str, DataFrame], new_deadlines: DataFrame, patience_seconds: float
) -> Column:
    """Return whether a row's `added_at` is at or before the cutoff derived from this batch's rows and deadlines."""
    timeout_micros = round(patience_seconds * SECOND)
    cutoffs = [
        df.select((unix_micros("added_at") - timeout_micros).alias("until"))
        for df in feeds.values()
    ]
    cutoffs.append(new_deadlines.select(unix_micros("until").alias("until")))
    return (
        unix_micros("added_at")
        <= lit(union_all(cutoffs).agg(F.max("until")).first()[0])
    ).eqNullSafe(True)


class RowBuffer:
    """A named buffer that combines rows carried over from earlier batches with the current batch's rows."""

    def __init__(self, store: Warehouse, name: str, new_rows: DataFrame):
        schema = ", ".join(f"{column} {dtype}" for column, dtype in new_rows.dtypes)
        self._table: Table = store.table(f"{_BUFFER_PATH}/{name}", schema)
        self.rows = new_rows.unionByName(self._table.read())

    def keep(self, df: DataFrame | None) -> None:
        """Overwrite the buffer with `df` for the next batch, or clear it if `df` is None."""
        if df is not None or self._table.version():
            self._table.replace(self.rows.limit(0) if df is None else df)


def align_feeds(
    store: Warehouse, feeds: Mapping[str, DataFrame], overdue: Column
) -> list[DataFrame]:
    """Return each feed's rows up to the `seq` all feeds have reached or the last overdue row, whichever is later.

    The feeds share one sequence counter. Later rows are buffered, since another feed may still deliver earlier ones.
    """
    buffers = [RowBuffer(store, name, df) for name, df in feeds.items()]
    feed_seqs = union_all(
        buffer.rows.select(lit(index).alias("feed"), "seq", "added_at")
        for index, buffer in enumerate(buffers)
    )
    conditions = [overdue, *(col("feed") == index for index in range(len(buffers)))]
    max_overdue_seq, *max_seqs = feed_seqs.agg(
        *(F.max(when(condition, col("seq"))) for condition in conditions)
    ).first()
    cutoffs = [
        cutoff
        for cutoff in (max_overdue_seq, None if None in max_seqs else min(max_seqs))
        if cutoff is not None
    ]
    is_ready = col("seq") <= max(cutoffs) if cutoffs else lit(False)

    def update_buffer(index: int) -> None:
        has_pending_rows = max_seqs[index] is not None and (
            not cutoffs or max_seqs[index] > max(cutoffs)
        )
        buffers[index].keep(
            buffers[index].rows.filter(~is_ready) if has_pending_rows else None
        )

    map_concurrently(store.spark, update_buffer, range(len(buffers)))
    return [buffer.rows.filter(is_ready) for buffer in buffers]
