"""Forward raw container runtime feeds to the sharded status and log streams."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from jobtrail.concurrency import run_concurrently, map_concurrently
from jobtrail.model import DOCKER, KUBERNETES, LOGS, STATUS, runtime_of
from jobtrail.operators import docker, kubernetes, log_text
from jobtrail.scratch import materialize
from jobtrail.skew.keyed import (
    STEP_KEY,
    first_per_key,
    semi_join,
    anti_join,
    last_per_key,
    skew_join,
    union_all,
)
from jobtrail.sources.payloads import EVENT_FORMATS
from jobtrail.sources.schemas import TABLE_SCHEMAS
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import runner
from jobtrail.streaming.waiting import (
    RowBuffer,
    get_deadlines_table,
    align_feeds,
    is_overdue,
)

_EVENT_COLUMNS = [
    "event_id",
    *EVENT_FORMATS[STATUS].names,
    "event_time",
    "added_at",
    "seq",
    "part",
]
_LOG_SOURCE_COLUMNS = ["source_id", "container_name", *STEP_KEY]


@dataclass(frozen=True)
class DockerFeeds:
    """Docker and Podman feeds: lifecycle changes, container snapshots and logs keyed by container id."""

    telemetry: Telemetry

    def sources(self) -> dict[str, DataFrame]:
        """Return the input streams for `status_events`."""
        changes = docker.lifecycle_changes(self.telemetry.stream("container_events"))
        snapshots = docker.snapshot_statuses(
            self.telemetry.stream("container_inspects")
        )
        return {"changes": changes, "snapshots": snapshots.drop("event_id")}

    def status_events(
        self, store: Warehouse, overdue: Column, new_rows: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return a micro-batch's status events and persist the state needed by later batches.

        A change is buffered until its container's first snapshot arrives, which also blocks the job's later events.
        """
        key = ["container_id"]
        state_table = store.keyed_table(
            "forwarder/container_statuses", "container_id string, status string", key
        )
        launches = store.table(
            "forwarder/launches",
            "container_id string, image string, cmd string",
            lookup_by=key[0],
        )
        observations = materialize(union_all(align_feeds(store, new_rows, overdue)))
        changes, new_state = docker.detect_status_changes(
            observations, state_table.lookup(observations)
        )
        first_snapshots = first_per_key(new_rows["snapshots"], key, "seq")
        new_launches = materialize(
            launches.absent(first_snapshots.select(*key, "image", "cmd"), key)
        )
        buffer, *_ = run_concurrently(
            store.spark,
            lambda: RowBuffer(
                store,
                "docker_events",
                materialize(changes.select(*_EVENT_COLUMNS, *key, "cause")),
            ),
            lambda: state_table.upsert(new_state, delete_if=col("status").isNull()),
            lambda: launches.append(new_launches),
        )
        known_launches = new_launches.unionByName(launches.lookup(buffer.rows, key))
        events = docker.with_launch_details(buffer.rows, known_launches)
        blocked = anti_join(
            buffer.rows.filter(docker.needs_launch_details() & ~overdue),
            known_launches,
            key,
        )
        if blocked.isEmpty():
            buffer.keep(None)
            return events
        queued = skew_join(
            events,
            blocked.groupBy("job_id").agg(F.min("seq").alias("stuck_at")),
            ["job_id"],
            "left",
        )
        queued = materialize(queued)
        buffer.keep(queued.filter("seq >= stuck_at"))
        return queued.filter("stuck_at IS NULL OR seq < stuck_at")

    def descriptions(self) -> DataFrame:
        """Return the container metadata stream for `log_sources`."""
        return self.telemetry.stream("container_inspects").select(
            "seq", "container_id", "name", "config"
        )

    def log_sources(self, metadata: DataFrame) -> DataFrame:
        """Map each `source_id` to its job and step, using its first snapshot."""
        return docker.get_container_metadata(metadata).withColumnRenamed(
            "container_id", "source_id"
        )

    def wanted_chunks(self, store: Warehouse, chunks: DataFrame) -> DataFrame:
        """Return all chunks. Output that is read twice is published twice, with the same ids."""
        return chunks


@dataclass(frozen=True)
class KubernetesFeeds:
    """Kubernetes and OpenShift feeds: Job events, pod events and logs keyed by pod uid."""

    telemetry: Telemetry

    def sources(self) -> dict[str, DataFrame]:
        """Return the input streams for `status_events`."""
        jobs = kubernetes.job_observations(self._watched("k8s_job_events"))
        return {
            "jobs": jobs,
            "pods": self._watched("k8s_pod_events").withColumn(
                "added_at", col("received_at")
            ),
        }

    def status_events(
        self, store: Warehouse, overdue: Column, new_rows: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return a micro-batch's status events and persist the state needed by later batches."""
        state_table = store.keyed_table(
            "forwarder/job_statuses",
            "job_name string, status string, failure_sent boolean",
            ["job_name"],
        )
        exited_pods = store.keyed_table(
            "forwarder/exited_pods",
            "pod_name string, seq bigint, job_name string, exit_code int",
            ["pod_name"],
        )
        pod_names = store.table(
            "forwarder/pod_names",
            "job_name string, pod_name string",
            lookup_by="job_name",
        )
        jobs, pods = align_feeds(store, new_rows, overdue)
        failures = kubernetes.pod_failures(pods)
        versions = kubernetes.pod_versions(pods)
        all_versions = versions.unionByName(
            exited_pods.lookup(pod_names.lookup(jobs, ["job_name"]))
        )
        previous_state = state_table.lookup(union_all([jobs, failures]))
        events, new_state = kubernetes.status_changes(
            jobs, failures, all_versions, previous_state
        )
        latest_versions = materialize(last_per_key(versions, ["pod_name"], "seq"))
        run_concurrently(
            store.spark,
            lambda: state_table.upsert(new_state, delete_if=col("status") == ""),
            lambda: exited_pods.upsert(
                latest_versions, delete_if=col("exit_code").isNull()
            ),
            lambda: pod_names.append(latest_versions.dropna()),
        )
        return events

    def descriptions(self) -> DataFrame:
        """Return the pod metadata stream, pruned to what `log_sources` needs because every batch is materialized."""
        return kubernetes.started_pods(self._watched("k8s_pod_events"))

    def log_sources(self, metadata: DataFrame) -> DataFrame:
        """Map each `source_id` to its job and step, using the first row that shows its pod as started."""
        return kubernetes.identities(metadata).withColumnRenamed("uid", "source_id")

    def wanted_chunks(self, store: Warehouse, chunks: DataFrame) -> DataFrame:
        """Keep only chunks from each pod's first tail, since every tail reads the log from the beginning."""
        tails = store.table(
            "forwarder/pod_tails",
            "source_id string, tail_id bigint",
            lookup_by="source_id",
        )
        known_tails = tails.lookup(chunks, ["source_id"])
        new_tails = materialize(
            anti_join(log_text.first_tails(chunks), known_tails, ["source_id"])
        )
        tails.append(new_tails)
        return semi_join(
            chunks, known_tails.unionByName(new_tails), ["source_id", "tail_id"]
        )

    def _watched(self, feed: str) -> DataFrame:
        return kubernetes.filter_worker_rows(
            self.telemetry.stream(feed), self.telemetry.namespace
        )


def _create_feeds(
    telemetry: Telemetry, environments: Iterable[str]
) -> dict[str, DockerFeeds | KubernetesFeeds]:
    runtimes = sorted({runtime_of(environment) for environment in environments})
    if not runtimes:
        raise ValueError("name at least one compute environment")
    return {
        runtime: {DOCKER: DockerFeeds, KUBERNETES: KubernetesFeeds}[runtime](telemetry)
        for runtime in runtimes
    }


def forward_statuses(
    telemetry: Telemetry, store: Warehouse, *environments: str, every: str | None = None
) -> StreamingQuery:
    """Publish the status changes of one or more compute environments, each event id once per runtime.

    A job's events keep the order of its runtime's feeds. The counters of two runtimes cannot be compared,
    so their events are merged by time of arrival. Rows wait for the runtime's other feed until
    `waiting.stop_waiting` releases them or, in a job that keeps running, the telemetry's patience runs out.
    """
    feeds = _create_feeds(telemetry, environments)
    sources = {
        runtime: runtime_feeds.sources() for runtime, runtime_feeds in feeds.items()
    }
    order_by = (
        ["seq", "part"] if len(feeds) == 1 else ["added_at", "source", "seq", "part"]
    )
    dedup_key = ["source", "event_id"]

    def process_batch(
        store: Warehouse, new_deadlines: DataFrame, **new_rows: DataFrame
    ) -> None:
        overdue = is_overdue(
            new_rows if every else {}, new_deadlines, telemetry.patience_seconds
        )

        def build_events(runtime: str) -> DataFrame:
            runtime_rows = {name: new_rows[name] for name in sources[runtime]}
            return (
                feeds[runtime]
                .status_events(store, overdue, runtime_rows)
                .select(*_EVENT_COLUMNS)
            )

        sent_ids = store.table(
            "forwarder/sent_ids", "source string, event_id string", lookup_by="event_id"
        )
        deduped = materialize(
            first_per_key(
                union_all(map_concurrently(store.spark, build_events, feeds)),
                dedup_key,
                "seq",
                "part",
            )
        )
        unsent = (
            materialize(sent_ids.absent(deduped, dedup_key))
            if sent_ids.version()
            else deduped
        )
        run_concurrently(
            store.spark,
            lambda: store.stream(STATUS).publish(unsent, order_by),
            lambda: sent_ids.append(unsent),
        )

    streams = {
        name: df
        for runtime_sources in sources.values()
        for name, df in runtime_sources.items()
    }
    name = "_".join([*feeds, "status_forwarder"])
    return runner.start(
        store,
        name,
        process_batch,
        every,
        new_deadlines=get_deadlines_table(store).stream(),
        **streams,
    )


def _build_log_events(
    store: Warehouse, runtime: str, chunks: DataFrame, source_metadata: DataFrame
) -> DataFrame:
    """Build log events for chunks with a known source. Buffer the rest until their source's metadata arrives."""
    key = ["source_id"]
    schema = "source_id string, container_name string, job_id string, job_type string"
    sources = store.table(
        f"forwarder/{runtime}_log_sources", schema, lookup_by="source_id"
    )
    buffer = store.table(
        f"forwarder/{runtime}_parked_chunks",
        TABLE_SCHEMAS["log_chunks"],
        lookup_by="source_id",
    )
    new_sources = materialize(
        sources.absent(source_metadata.select(*_LOG_SOURCE_COLUMNS), key)
    )
    known_sources = new_sources.unionByName(sources.lookup(chunks, key))
    released_chunks = buffer.lookup(new_sources, key)
    run_concurrently(
        store.spark,
        lambda: sources.append(new_sources),
        lambda: buffer.append(anti_join(chunks, known_sources, key)),
    )
    # Unnamed Docker containers belong to no job. Pods are identified by uid, so they need no name.
    valid_sources = (
        known_sources.filter(col("container_name") != "")
        if runtime == DOCKER
        else known_sources
    )
    return log_text.build_log_events(chunks.unionByName(released_chunks), valid_sources)


def forward_logs(
    telemetry: Telemetry, store: Warehouse, *environments: str, every: str | None = None
) -> StreamingQuery:
    """Publish the container output of one or more compute environments as lines and end-of-log markers.

    Output that lands before its container's snapshot or pod row goes out, in order, when that row lands.
    """
    feeds = _create_feeds(telemetry, environments)

    def process_batch(
        store: Warehouse, chunks: DataFrame, **metadata: DataFrame
    ) -> None:
        def build_events(runtime: str) -> DataFrame:
            selected_chunks = feeds[runtime].wanted_chunks(
                store, chunks.filter(col("runtime") == runtime)
            )
            return _build_log_events(
                store,
                runtime,
                selected_chunks,
                feeds[runtime].log_sources(metadata[runtime]),
            )

        store.stream(LOGS).publish(
            materialize(union_all(map_concurrently(store.spark, build_events, feeds)))
        )

    chunks = telemetry.stream("log_chunks").filter(col("runtime").isin(*feeds))
    metadata = {
        runtime: runtime_feeds.descriptions()
        for runtime, runtime_feeds in feeds.items()
    }
    return runner.start(
        store,
        "_".join([*feeds, "log_forwarder"]),
        process_batch,
        every,
        chunks=chunks,
        **metadata,
    )
