"""Ingest the runtimes' native JSON into typed feeds, which the forwarders read through `get_ingested_feeds`."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from jobtrail.concurrency import run_concurrently
from jobtrail.sources import native
from jobtrail.sources.schemas import TABLE_SCHEMAS
from jobtrail.sources.tables import StreamableTable, Table
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner


def get_ingested_feeds(store: Warehouse, **options) -> Telemetry:
    """Return a `Telemetry` source over the directory of typed feeds."""
    return Telemetry(store.spark, store.path("feeds"), **options)


def get_feed_table(store: Warehouse, name: str) -> StreamableTable:
    """Return the table for one of the four typed feeds."""
    return store.followed_table(f"feeds/{name}.parquet", TABLE_SCHEMAS[name])


def get_unused_records_table(store: Warehouse, source_name: str) -> Table:
    """Return the table of raw records that produced no typed row, with an outcome of 'rejected' or 'skipped'."""
    return store.table(
        f"unused/{source_name}", f"{TABLE_SCHEMAS[source_name]}, outcome string"
    )


def _ingest(
    telemetry: Telemetry,
    store: Warehouse,
    source_name: str,
    parse: Callable[[DataFrame], DataFrame],
    feeds: Mapping[str, str],
    every: str | None,
) -> StreamingQuery:
    def process_batch(store: Warehouse, rows: DataFrame) -> None:
        feed_writers = (
            partial(
                get_feed_table(store, name).append,
                rows.filter(col("outcome") == kind).select(f"{kind}.*"),
            )
            for kind, name in feeds.items()
        )
        write_unused = partial(
            get_unused_records_table(store, source_name).append,
            rows.filter(~col("outcome").isin(*feeds)),
        )
        run_concurrently(store.spark, *feed_writers, write_unused)

    return runner.start(
        store,
        f"{source_name}_ingest",
        process_batch,
        every,
        rows=parse(telemetry.stream(source_name)),
    )


def ingest_docker(
    telemetry: Telemetry, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse `docker_records` into the `container_events` and `container_inspects` feeds."""
    return _ingest(
        telemetry,
        store,
        "docker_records",
        native.read_docker,
        native.DOCKER_FEEDS,
        every,
    )


def ingest_kubernetes(
    telemetry: Telemetry, store: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse `k8s_records` into the `k8s_job_events` and `k8s_pod_events` feeds."""
    return _ingest(
        telemetry,
        store,
        "k8s_records",
        native.read_kubernetes,
        native.KUBERNETES_FEEDS,
        every,
    )
