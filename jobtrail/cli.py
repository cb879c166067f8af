"""The command line: ready-made queries, streaming services, housekeeping and lookups of one job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtrail import lookups
from jobtrail.jobs import delivery, maintenance
from jobtrail.model import (
    ACKED_EVENT_TYPES,
    DOCKER,
    ENVIRONMENTS,
    EVENT_TYPES,
    KUBERNETES,
    LOG_RETENTION_DAYS,
    LOGS,
    CLEANUP_TIMEOUT_SECONDS,
    NUM_SHARDS,
    STATUS,
    runtime_of,
)
from jobtrail.operators import recovery
from jobtrail.operators.serving import DEFAULT_PAGE_LINES
from jobtrail.plans import (
    forwarding,
    logs,
    models,
    monitors,
    runtimes,
    serving,
    statuses,
    streams,
    workflows,
)
from jobtrail.session import build_session
from jobtrail.sources.telemetry import Telemetry
from jobtrail.sources.warehouse import Warehouse
from jobtrail.streaming import (
    consumers,
    control,
    forwarders,
    handlers,
    ingest,
    runner,
    waiting,
)

SERVICES = (
    "status-forwarder",
    "log-forwarder",
    "status-consumer",
    "log-consumer",
    "orchestrator",
    "cleanup-timer",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            forwarding,
            runtimes,
            statuses,
            logs,
            workflows,
            streams,
            serving,
            monitors,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _print_json_rows(df: DataFrame) -> None:
    for line in df.toJSON().toLocalIterator():
        print(line)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.shards)


def _list(options: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](build_session(), options.telemetry)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _start_service(
    service: str, telemetry: Telemetry, store: Warehouse, options: argparse.Namespace
) -> StreamingQuery:
    trigger_interval = options.every
    match service:
        case "status-forwarder":
            return forwarders.forward_statuses(
                telemetry, store, *options.environments, every=trigger_interval
            )
        case "log-forwarder":
            return forwarders.forward_logs(
                telemetry, store, *options.environments, every=trigger_interval
            )
        case "status-consumer":
            return consumers.consume_statuses(
                store.stream(STATUS).entry_stream(), store, trigger_interval
            )
        case "log-consumer":
            return consumers.consume_logs_fault_tolerant(
                store.stream(LOGS).entry_stream(), store, every=trigger_interval
            )
        case "orchestrator":
            return consumers.orchestrate(
                telemetry, store.stream(STATUS).entry_stream(), store, trigger_interval
            )
        case "request-sender":
            return control.send_requests(
                store, resolve_name(options.control_plane), trigger_interval
            )
    return control.start_cleanup_timer(store)


def _run(options: argparse.Namespace) -> None:
    store = _open_warehouse(options)
    telemetry = Telemetry(
        store.spark,
        options.telemetry,
        namespace=options.namespace,
        patience_seconds=options.patience,
    )
    services = [
        service for service in SERVICES if service in (options.services or SERVICES)
    ]
    services += ["request-sender"] if options.control_plane else []
    if options.every:
        timers = (
            [control.start_release_timer(telemetry, store, options.every)]
            if "status-forwarder" in services
            else []
        )
        runner.await_queries(
            *timers,
            *(
                _start_service(service, telemetry, store, options)
                for service in services
            ),
        )
        return
    waiting.advance_deadline(
        store, datetime.now(UTC) - timedelta(seconds=options.patience)
    )
    for service in services:
        if service == "cleanup-timer":
            control.check_cleanups(store)
        else:
            runner.await_queries(_start_service(service, telemetry, store, options))


def _ingest(options: argparse.Namespace) -> None:
    store = _open_warehouse(options)
    jobs = {DOCKER: ingest.ingest_docker, KUBERNETES: ingest.ingest_kubernetes}
    telemetry = Telemetry(store.spark, options.telemetry)
    runtime_names = set(map(runtime_of, options.environments))
    runner.await_queries(
        *(jobs[runtime](telemetry, store, options.every) for runtime in runtime_names)
    )


def _reclaim(options: argparse.Namespace) -> None:
    store = _open_warehouse(options)
    now = datetime.now(UTC)
    if options.handler:
        name, import_path = options.handler
        redeliver = (
            handlers.drain_to_handler
            if options.drain
            else handlers.redeliver_to_handler
        )
        _print_json_rows(
            redeliver(
                store.stream(STATUS).read(), store, name, resolve_name(import_path), now
            )
            .groupBy("outcome")
            .count()
        )
        return
    recover = delivery.drain if options.drain else delivery.reclaim
    for event_type in ACKED_EVENT_TYPES:
        pending = recovery.update_idle_times(
            store.pending(event_type).read().filter(handlers.is_claimable_by(None)), now
        )
        decisions = recover(
            store, store.stream(event_type).read(), pending, event_type, now
        )
        _print_json_rows(decisions.groupBy("event_type", "outcome").count())


def _replay(options: argparse.Namespace) -> None:
    for event_type in ACKED_EVENT_TYPES:
        _print_json_rows(
            delivery.replay_dead_letters(_open_warehouse(options), event_type)
            .groupBy("effect")
            .count()
        )


def _print_retired_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(json.dumps({"retired_folder": folder}))


def _expire(options: argparse.Namespace) -> None:
    store = _open_warehouse(options)
    _print_json_rows(
        maintenance.expire_logs(store, datetime.now(UTC), options.days).orderBy(
            "log_date"
        )
    )
    _print_retired_folders(store.log_index.retired_folders())


def _trim(options: argparse.Namespace) -> None:
    caps = (dict.fromkeys(EVENT_TYPES, options.cap), options.cap) if options.cap else ()
    _print_retired_folders(maintenance.enforce_caps(_open_warehouse(options), *caps))


def _metrics(options: argparse.Namespace) -> None:
    _print_json_rows(lookups.get_stream_health(_open_warehouse(options)))


def _show(options: argparse.Namespace) -> None:
    store = _open_warehouse(options)
    if options.what == "logs":
        _print_json_rows(
            lookups.get_log_page(store, options.job_id, options.limit, options.offset)
        )
    else:
        lookup_functions = {
            "status": lookups.step_statuses,
            "workflow": lookups.workflow_state,
            "story": lookups.replay,
        }
        _print_json_rows(lookup_functions[options.what](store, options.job_id))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="the root folder of the stored tables",
            )
            subparser.add_argument(
                "--shards",
                type=int,
                default=NUM_SHARDS,
                help="the number of shards per stream",
            )
        return subparser

    add_command("list", _list, "List the ready-made queries.", needs_warehouse=False)

    query = add_command(
        "query",
        _query,
        "Run a ready-made query over a telemetry folder.",
        needs_warehouse=False,
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument(
        "--telemetry", required=True, help="the folder of the input tables"
    )
    query.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )

    run = add_command(
        "run", _run, "Run some services, or all, until they have caught up or for good."
    )
    run.add_argument(
        "services",
        nargs="*",
        choices=SERVICES,
        metavar="SERVICE",
        help=", ".join(SERVICES),
    )
    run.add_argument(
        "--namespace", default="default", help="the Kubernetes namespace of the workers"
    )
    run.add_argument(
        "--control-plane",
        metavar="MODULE:FUNCTION",
        help="also hand the outbox's requests to this",
    )
    run.add_argument(
        "--patience",
        type=float,
        default=CLEANUP_TIMEOUT_SECONDS,
        help="seconds that a feed may lag behind",
    )

    load = add_command(
        "ingest",
        _ingest,
        "Turn the runtimes' own JSON into typed feeds under WAREHOUSE/feeds.",
    )
    for command_parser in (run, load):
        command_parser.add_argument(
            "--telemetry", required=True, help="the folder of the input tables"
        )
        command_parser.add_argument(
            "--environments", nargs="+", choices=ENVIRONMENTS, default=[DOCKER]
        )
        command_parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '2 seconds'",
        )

    reclaim = add_command(
        "reclaim",
        _reclaim,
        "Deliver idle pending entries again and quarantine exhausted ones.",
    )
    reclaim.add_argument(
        "--drain", action="store_true", help="settle the whole backlog, idle or not"
    )
    reclaim.add_argument(
        "--handler",
        nargs=2,
        metavar=("NAME", "MODULE:FUNCTION"),
        help="deliver to your own handler",
    )

    add_command(
        "replay-dead-letters",
        _replay,
        "Append the valid dead letters to their streams again.",
    )

    trim = add_command(
        "trim",
        _trim,
        "Cap the streams and dead letters, and list the folders that are no longer read.",
    )
    trim.add_argument(
        "--cap",
        type=int,
        help="one cap for all shards and dead-letter tables, in place of the defaults",
    )

    expire = add_command(
        "expire-logs",
        _expire,
        "Remove old lines from the log index, and list the retired folders.",
    )
    expire.add_argument("--days", type=int, default=LOG_RETENTION_DAYS)

    add_command("metrics", _metrics, "Print the depth and backlog of every shard.")

    show = add_command(
        "show", _show, "Print what is stored about one job, as JSON lines."
    )
    show.add_argument("what", choices=("status", "workflow", "logs", "story"))
    show.add_argument("job_id")
    show.add_argument("--limit", type=int, default=DEFAULT_PAGE_LINES)
    show.add_argument("--offset", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(options)
