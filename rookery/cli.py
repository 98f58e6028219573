"""Command-line interface. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``.

The commands that build marts exit with status 1 if the quality gate fails, so that a scheduler
marks the run as failed.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from rookery.ingest.job import ingest
from rookery.plans.publish import Build
from rookery.plans.refresh import full_refresh, rebuild_and_serve, refresh_with_pull
from rookery.plans.warehouse import Warehouse
from rookery.run_dates import today
from rookery.session import build_session
from rookery.sources.jdbc import Database
from rookery.sources.store import TableStore
from rookery.streaming.sink import StreamSink

# Every public function in these modules takes a SparkSession and a folder of tables.
QUERY_MODULES = (
    "sources.queries",
    "ingest.queries",
    "star.queries",
    "marts.queries",
    "quality.queries",
    "dashboard.queries",
    "plans.queries",
    "streaming.queries",
    "analysis.queries",
    "models.queries",
    "reports.players",
    "reports.games",
)


def load_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries available to ``rookery run``, keyed by name."""
    modules = [import_module(f"rookery.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.root)


def _exit_status(build_result: Build) -> int:
    build_result.summary().show(truncate=False)
    return 0 if build_result.published else 1


def _output_result(result_df: DataFrame, args: Namespace) -> int:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def _refresh(args: Namespace) -> int:
    """Run the full pipeline, from processed tables or landed documents to published marts."""
    result = full_refresh(
        _open_warehouse(args),
        args.run_date,
        landing=args.landing,
        processed=args.processed,
        force_ingest=args.force_ingest,
        force_reload=args.force_reload,
        stop_after_load=args.stop_after_load,
    )
    return _exit_status(result.build) if result.build else 0


def _merge(args: Namespace) -> int:
    """Merge a pull's processed tables into the star schema and marts if the quality gate passes."""
    warehouse = _open_warehouse(args)
    processed_tables = ingest(warehouse.spark, args.processed)
    return _exit_status(refresh_with_pull(warehouse, processed_tables, args.run_date))


def _build(args: Namespace) -> int:
    """Rebuild, validate and publish the marts from the loaded star schema."""
    return _exit_status(rebuild_and_serve(_open_warehouse(args), args.run_date))


def _tables(args: Namespace) -> int:
    """List the warehouse's tables with their sizes."""
    warehouse = _open_warehouse(args)
    warehouse.attach()
    return _output_result(warehouse.inventory(), args)


def _sql(args: Namespace) -> int:
    """Run Spark SQL against the warehouse's public and marts schemas."""
    warehouse = _open_warehouse(args)
    warehouse.attach()
    return _output_result(warehouse.spark.sql(args.statement), args)


def _push(args: Namespace) -> int:
    """Copy published tables into a relational database, for tools that cannot read from Spark."""
    database = Database(args.url, dict(option.split("=", 1) for option in args.option))
    for name, df in _open_warehouse(args).marts().read_all(args.table).items():
        database.write(df, f"{args.schema}.{name}")
    return 0


def _superseded(args: Namespace) -> int:
    """Print the folders of a warehouse or stream sink that no table references any more."""
    for path in TableStore(build_session(), args.root).superseded():
        print(path)
    return 0


def _list(_: Namespace) -> int:
    """List the built-in queries."""
    for name, query in load_query_registry().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run(args: Namespace) -> int:
    """Run a built-in query on a folder of tables."""
    query = load_query_registry()[args.query]
    query_params = inspect.signature(query).parameters
    for option in ("run_date", "sink", "schema_prefix"):
        if getattr(args, option) and option not in query_params:
            raise SystemExit(f"{args.query} takes no --{option.replace('_', '-')}")
    spark = build_session()
    if args.run_date:
        query = partial(query, run_date=args.run_date)
    if args.schema_prefix:
        query = partial(query, schema_prefix=args.schema_prefix)
    if args.sink:
        sink = StreamSink(spark, args.sink, args.interval, args.max_batch_bytes)
        query = partial(query, sink=sink)
    return _output_result(query(spark, args.folder), args)


def _build_parser() -> ArgumentParser:
    warehouse_parser, date_parser, output_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument("root", help="the folder that holds the warehouse")
    date_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today(),
        help="default: today in UTC",
    )
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = ArgumentParser(
        prog="rookery", description="Player and game analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(handler=handler)
        return subparser

    refresh = add_command("refresh", _refresh, warehouse_parser, date_parser)
    refresh.add_argument("--landing", help="the folder of landed documents")
    refresh.add_argument(
        "--processed", help="the folder of processed tables, if not the root's"
    )
    refresh.add_argument(
        "--force-ingest", action="store_true", help="rebuild the processed tables"
    )
    refresh.add_argument(
        "--force-reload", action="store_true", help="replace a populated star"
    )
    refresh.add_argument(
        "--stop-after-load", action="store_true", help="leave the marts alone"
    )
    merge = add_command("merge", _merge, warehouse_parser, date_parser)
    merge.add_argument("processed", help="the folder of the pull's processed tables")
    add_command("build", _build, warehouse_parser, date_parser)
    add_command("tables", _tables, warehouse_parser, output_parser)
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    push = add_command("push", _push, warehouse_parser)
    push.add_argument("url", help="the database's JDBC URL")
    push.add_argument(
        "--schema", default="marts", help="the schema there, by default marts"
    )
    push.add_argument(
        "--table", action="append", help="copy only this table; may be repeated"
    )
    push.add_argument(
        "--option", action="append", default=[], help="a JDBC option as KEY=VALUE"
    )
    add_command("superseded", _superseded, warehouse_parser)
    add_command("list", _list)
    run = add_command("run", _run, output_parser)
    run.add_argument(
        "query",
        choices=load_query_registry(),
        metavar="query",
        help="see: rookery list",
    )
    run.add_argument("folder", help="the folder of tables")
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="for queries that depend on one"
    )
    run.add_argument(
        "--sink", help="for streams: a lasting folder, so that a rerun resumes"
    )
    run.add_argument(
        "--interval", help="with --sink: keep running, for example '5 minutes'"
    )
    run.add_argument(
        "--max-batch-bytes", type=int, help="with --sink: the most input per batch"
    )
    run.add_argument(
        "--schema-prefix", help="for queries that name tables in the catalog"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rookery").setLevel(logging.INFO)
    return args.handler(args)
