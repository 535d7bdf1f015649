"""Command-line interface to build the warehouse, ingest files, run streams and query results."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labstrata.analytics import queries as analytics_queries
from labstrata.functions.times import as_utc, utc_now
from labstrata.marts import queries as mart_queries
from labstrata.marts.groups import define_group_marts
from labstrata.operators.constraints import KeyViolation, SchemaDrift
from labstrata.plans import daily
from labstrata.plans import queries as plan_queries
from labstrata.plans.build import BuildFailed
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.quality import queries as quality_queries
from labstrata.serving import queries as serving_queries
from labstrata.serving.filters import BadRequest, apply_filter_request
from labstrata.serving.publication import (
    attach_catalog,
    build_model_sql,
    publish_catalog,
)
from labstrata.serving.requests import serve_request
from labstrata.serving.shares import Share
from labstrata.serving.views import publish, build_readers, rows_of
from labstrata.session import get_session
from labstrata.sources import sheets
from labstrata.sources.archive import summarize_archive, read_archive
from labstrata.sources.csv_files import BadExport
from labstrata.sources.envelopes import stream_envelopes
from labstrata.sources.jdbc import Database
from labstrata.sources.lake import ChangeLake
from labstrata.sources.replica import OBJECT_EVENTS, Replica, load_replica
from labstrata.sources.tables import FILES_PER_BATCH, Sources
from labstrata.sources.usage import ingest_usage_folder
from labstrata.staging import queries as staging_queries
from labstrata.streaming import changes, consumers, routing
from labstrata.streaming import queries as streaming_queries
from labstrata.streaming.jobs import Streams
from labstrata.streaming.replication import SERVICE_FEEDS, Feed
from labstrata.vault import queries as vault_queries
from labstrata.warehouse import Layer, Table, Warehouse

log = logging.getLogger("labstrata")

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    [
        staging_queries,
        vault_queries,
        mart_queries,
        streaming_queries,
        quality_queries,
        serving_queries,
        analytics_queries,
        plan_queries,
    ]
)

# Maps each streaming job name to its source table and start function.
STREAMING_JOBS = {
    **{
        consumer.route.name: ("bus_events", consumer.start)
        for consumer in consumers.CONSUMERS
    },
    "variant_sites": ("bus_events", consumers.land_variant_sites),
    "routing": ("bus_events", routing.route_events),
    "alerts": ("bus_events", routing.alert_on_rejects),
    "library_lake": (
        "library_changes",
        partial(changes.land_changes, feed="library_changes"),
    ),
    "current_libraries": ("library_changes", changes.apply_library_changes),
    "object_inventory": ("object_events", changes.track_objects),
}


def _get_load_history(args: Arguments) -> LoadHistory:
    return (
        RECORDED_HISTORY if args.recorded_history else LoadHistory({}, args.load_time)
    )


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the staging, vault and mart layers. Handles both initial and incremental builds."""
    groups = (
        define_group_marts(owner, re.sub(r"[^a-z0-9]+", "_", owner.lower()))
        for owner in args.group
    )
    extra_marts = [*daily.EXTERNAL_MARTS, *(mart for group in groups for mart in group)]
    warehouse = Warehouse(spark, args.warehouse)
    sources = Sources(spark, args.sources)
    refresh = ["*"] if args.full_refresh else args.refresh
    counts = daily.build_warehouse(
        warehouse, sources, _get_load_history(args), refresh, extra_marts
    )
    if args.database:
        publish_catalog(warehouse, args.database, daily.PUBLIC_VIEWS)
    return counts


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean a CSV export and reload its landing table, to be staged by the next build."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.kind == "usage":
        return ingest_usage_folder(warehouse, args.export)
    if args.kind == "lims":
        return sheets.ingest_lims_export(warehouse, args.export, args.exported_at)
    tabs = sheets.list_workbook_tabs(spark, args.export)
    return sheets.ingest_tracking_export(warehouse, tabs, args.exported_at)


def _replicate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload a replica table from a CSV dump. Defaults to the file service's event log."""
    replica = OBJECT_EVENTS
    if args.table:
        name, ddl = args.table
        replica = Replica(Table(name, Layer.REPLICA, ddl, tuple(args.key)))
    return load_replica(Warehouse(spark, args.warehouse), replica, args.dump)


def _archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the JSON documents in a directory tree by type, source and day."""
    return summarize_archive(read_archive(spark, args.root, args.one_per_file))


def _lake(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read date-partitioned CDC files as one table, recording new columns in the catalog."""
    return ChangeLake(spark, args.root, args.catalog).scan()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run streaming jobs until all available data is processed, or indefinitely with --interval."""
    streams = Streams(Warehouse(spark, args.warehouse), args.interval)
    active_queries = []
    for source, start in map(STREAMING_JOBS.get, args.jobs):
        if args.envelopes and source == "bus_events":
            stream_df = stream_envelopes(spark, args.envelopes)
        else:
            stream_df = Sources(spark, args.sources).stream(
                source, args.files_per_batch
            )
        active_queries.append(start(streams, stream_df))
    _await_termination(active_queries)


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Ingest CDC feeds for arbitrary tables and maintain an up-to-date replica of each."""
    streams = Streams(Warehouse(spark, args.warehouse), args.interval)
    read_stream = partial(
        Sources(spark, args.sources).stream, files_per_batch=args.files_per_batch
    )
    feeds = SERVICE_FEEDS
    if args.feeds:
        feeds = [
            Feed(**definition) for definition in json.loads(args.feeds.read_text())
        ]
    feed_queries = (
        feed.start(streams, read_stream(feed.name, ddl=feed.ddl)) for feed in feeds
    )
    _await_termination([query for queries in feed_queries for query in queries])


def _await_termination(active_queries: list[StreamingQuery]) -> None:
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute one table, audit or analysis directly from the source tables."""
    query = QUERIES[args.name]
    if "history" in inspect.signature(query).parameters:
        query = partial(query, history=_get_load_history(args))
    return query(spark, args.sources)


def _get_readers(
    spark: SparkSession, args: Arguments
) -> dict[str, Callable[[], DataFrame]]:
    return build_readers(Warehouse(spark, args.warehouse), daily.VIEWS.items())


def _cmd_table(spark: SparkSession, args: Arguments) -> DataFrame:
    readers = _get_readers(spark, args)
    if args.table not in readers:
        raise BadRequest(f"there is no table {args.table}; there are {sorted(readers)}")
    return readers[args.table]()


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and views."""
    if args.database:
        attach_catalog(Warehouse(spark, args.warehouse), args.database)
    tokens = set(re.findall(r"\w+", args.statement.lower()))
    for name, read in _get_readers(spark, args).items():
        if name in tokens:
            publish(read(), name)
    return spark.sql(args.statement)


def _request(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a JSON filter request to a table."""
    return apply_filter_request(_cmd_table(spark, args), args.filter)


def _page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Serve a JSON request on a published mart, with column selection, sorting and pagination."""
    warehouse = Warehouse(spark, args.warehouse)
    marts = {
        name: partial(rows_of, warehouse, mart)
        for name, mart in daily.PUBLIC_VIEWS.items()
    }
    page = serve_request(marts, args.request)
    log.info("the whole answer has %d rows", page.total_count)
    return page.rows


def _share(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restrict a table's columns and rows, optionally publishing the result as a permanent view."""
    if not args.publish:
        return Share(args.table, args.allow, args.deny, args.where).restrict(
            _cmd_table(spark, args)
        )
    (database, name), warehouse = args.publish, Warehouse(spark, args.warehouse)
    models = {model.name: model for model in daily.CORE} | daily.PUBLIC_VIEWS
    if args.table not in models:
        raise BadRequest(
            f"{args.table} cannot be published; these can: {sorted(models)}"
        )
    share = Share(name, args.allow, args.deny, args.where)
    publish_catalog(
        warehouse,
        database,
        {},
        [(share, build_model_sql(warehouse, models[args.table]))],
    )
    return spark.table(f"`{database}`.`{name}`")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a table over JDBC for another SQL engine, creating or reloading the target table."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    Database(args.url, properties).publish(_cmd_table(spark, args), args.table)


def _maintain(spark: SparkSession, args: Arguments) -> None:
    """Compact the specified tables and print directories that are no longer referenced."""
    for stored_table in Warehouse(spark, args.warehouse).tables():
        if stored_table.table.name in args.compact:
            stored_table.compact()
        for folder in stored_table.unused_folders():
            print(folder)


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    parsers = tuple(argparse.ArgumentParser(add_help=False) for _ in range(5))
    sources, warehouse, output, history, trigger = parsers
    sources.add_argument("--sources", required=True, help="folder of the source tables")
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    output.add_argument("--output", help="new folder for the whole result as Parquet")
    output.add_argument(
        "--show", type=int, default=70, help="rows to print without --output"
    )
    history.add_argument(
        "--load-time", type=_time, default=utc_now(), help="repeat it to resume"
    )
    history.add_argument(
        "--recorded-history", action="store_true", help="replay the recorded loads"
    )
    trigger.add_argument("--interval", help='such as "1 minute"')
    trigger.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("labstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    sources, warehouse, output, history, trigger = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, epilog=""
    ) -> Callable:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = commands.add_parser(
            name, parents=parents, formatter_class=formatter, **help_kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add = add_command("build", _build, sources, warehouse, output, history)
    add(
        "--full-refresh",
        action="store_true",
        help="rebuild all, even staging, from the sources",
    )
    add(
        "--refresh",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="rebuild only these tables",
    )
    add(
        "--group",
        action="append",
        default=[],
        metavar="OWNER",
        help="add a group's marts",
    )
    add("--database", help="catalog database for permanent views of the public marts")

    add = add_command("ingest", _ingest, warehouse, output)
    add("kind", choices=["usage", "lims", "tracking"])
    add(
        "export",
        help="CSV file or folder; for the workbook, a folder with a <tab>.csv per tab",
    )
    add(
        "--exported-at", type=_time, default=utc_now(), help="when a sheet was exported"
    )

    add = add_command("replicate", _replicate, warehouse, output)
    add("dump", help="CSV file or folder")
    add("--table", nargs=2, metavar=("NAME", "COLUMNS"), help="as in CREATE TABLE")
    add("--key", nargs="+", default=[], metavar="COLUMN")

    add = add_command("archive", _archive, output)
    add("root")
    add("--one-per-file", action="store_true", help="documents span lines")

    add = add_command("lake", _lake, output)
    add("root")
    add("--catalog", required=True, help="folder for what scans have learned")

    add = add_command("stream", _stream, sources, warehouse, trigger)
    add("jobs", nargs="+", choices=STREAMING_JOBS)
    add("--envelopes", help="folder of JSON envelopes to read instead of bus_events")

    add = add_command("follow", _follow, sources, warehouse, trigger)
    add(
        "--feeds",
        type=Path,
        help="JSON list of objects with name, ddl, key, order and dated_by",
    )

    query_help = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    add = add_command(
        "query", _query, sources, output, history, epilog=f"queries:\n{query_help}"
    )
    add("name", choices=QUERIES, metavar="name", help="one of the queries below")

    add = add_command("sql", _sql, warehouse, output)
    add("statement")
    add("--database", help="also see the views that were published as this database")

    add_command("page", _page, warehouse, output)("request")

    add = add_command("request", _request, warehouse, output)
    add("table")
    add("filter")

    add = add_command("share", _share, warehouse, output)
    add("table")
    add("--allow", nargs="+", metavar="COLUMN")
    add("--deny", nargs="+", default=[], metavar="COLUMN")
    add("--where", default="true")
    add(
        "--publish",
        nargs=2,
        metavar=("DATABASE", "NAME"),
        help="make it a permanent view",
    )

    add = add_command("export", _export, warehouse)
    add("table")
    add("url", help="JDBC URL")
    add("--properties", type=Path, help="JSON file of connection properties")

    add_command("maintain", _maintain, warehouse)(
        "--compact", nargs="+", default=[], metavar="TABLE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(get_session(), args)
    except (BadExport, BadRequest, BuildFailed, KeyViolation, SchemaDrift) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
    return 0
