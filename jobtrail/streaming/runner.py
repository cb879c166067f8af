"""Process the micro-batches of one or more streams with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from jobtrail.scratch import materialize, scratch_scope
from jobtrail.skew.keyed import union_all
from jobtrail.sources.warehouse import Warehouse

_SOURCE_COLUMN = "_source"


def _merged(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union multiple streams, with one struct column per source, so that they share micro-batches."""
    if len(sources) == 1:
        return next(iter(sources.values()))
    return union_all(
        df.select(struct("*").alias(source), lit(source).alias(_SOURCE_COLUMN))
        for source, df in sources.items()
    )


def _materialize_batch(
    batch_df: DataFrame, sources: Sequence[str], spark: SparkSession
) -> DataFrame:
    """Materialize a batch as files partitioned by source, so that reading one source prunes the others."""
    if len(sources) == 1:
        return materialize(batch_df, spark)
    # Each task reads a single source, so it need not sort by partition. This setting affects only the query's session.
    batch_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", len(sources)
    )
    return materialize(batch_df, spark, partition_by=_SOURCE_COLUMN)


def _split_by_source(
    batch_df: DataFrame, sources: Sequence[str]
) -> dict[str, DataFrame]:
    if len(sources) == 1:
        return {sources[0]: batch_df}
    return {
        source: batch_df.filter(col(_SOURCE_COLUMN) == source).select(f"{source}.*")
        for source in sources
    }


def start(
    store: Warehouse,
    name: str,
    process_batch: Callable[..., None],
    every: str | None = None,
    output_mode: str = "append",
    **sources: DataFrame,
) -> StreamingQuery:
    """Start a query that calls `process_batch(store, **new_rows)` per micro-batch, with each source's new rows.

    The query processes the available data and stops, unless `every` sets a trigger interval such as
    '2 seconds'. Spark commits a batch to the checkpoint only after `process_batch` returns, and
    replays it otherwise. Writes to the store are labelled with the batch, so replays are idempotent.
    """
    merged = _merged(sources)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint cannot reuse old batch labels.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            # A cached batch is read in whole, uncompressed partitions, whereas files are split by size and support
            # column pruning. Reading them in the store's session also restores adaptive (AQE) skew handling, which
            # is disabled for stateful queries, and ensures the state update runs only once.
            staged_df = _materialize_batch(batch_df, list(sources), store.spark)
            process_batch(
                store.for_batch(f"{name}-{query_id[:8]}-{batch_id}"),
                **_split_by_source(staged_df, list(sources)),
            )

    writer = merged.writeStream.foreachBatch(run_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
