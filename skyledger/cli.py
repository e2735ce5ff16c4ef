"""Command-line interface. Failed commands exit with a non-zero status so that schedulers can detect them."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import ANALYSES, AnalysisInputResolver
from skyledger.estimates.sketches import load_service_sketches
from skyledger.plans import appends, incremental
from skyledger.plans.bronze import BATCH_ROWS
from skyledger.plans.changes import load_history
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.plans.monthly_gold import refresh_stale_routes
from skyledger.plans.recall import recall_files
from skyledger.plans.refresh import METHODS, RETRY_WAIT_SECONDS, Refresh, layer_sizes
from skyledger.plans.tables import (
    ALL_TABLES,
    BACKFILL_REJECTS,
    LAYER_TABLES,
    MONTH_COLUMN,
    SILVER,
)
from skyledger.schema import CHANGE_SCHEMA
from skyledger.session import session_builder
from skyledger.sources import database
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import LoadRefused, Warehouse
from skyledger.streaming import feed, layers, runtime

# Maps each stream name to its (source reader, streaming job) pair.
STREAM_JOBS = {
    "all": (runtime.watch_csv_files, layers.stream_all_layers),
    "bronze": (runtime.watch_csv_files, layers.stream_bronze),
    "silver": (runtime.watch_records, layers.stream_silver),
    "gold": (runtime.watch_records, layers.stream_gold),
    "airline-days": (runtime.watch_changes, feed.stream_airline_days),
    "airport-windows": (runtime.watch_changes, feed.stream_airport_windows),
    "cancellation-bursts": (runtime.watch_changes, feed.stream_cancellation_bursts),
    "feed-health": (runtime.watch_changes, feed.stream_feed_health),
}

# JDBC credentials are read from environment variables to keep them out of process lists and logs.
CREDENTIAL_ENV_VARS = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. If `spark` is omitted, use a Hive-enabled session so that tables persist across runs."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    if args.command == "list":
        for name, analysis in ANALYSES.items():
            print(f"{name:<33}{inspect.getdoc(analysis).splitlines()[0]}")
        return
    spark = (
        spark
        or session_builder(f"skyledger {args.command}")
        .enableHiveSupport()
        .getOrCreate()
    )
    try:
        with scratch_scope():
            args.run(spark, args)
    except LoadRefused as exc:
        raise SystemExit(str(exc)) from exc


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild some or all layers."""
    refresh = Refresh(
        _build_warehouse(spark, args),
        args.deliveries,
        bronze_method=args.bronze,
        silver_method=args.silver,
        gold_method=args.gold,
        batch_rows=args.batch_rows,
        min_flights=args.min_flights,
        max_shrink=args.max_shrink,
        database=_build_database(args) if args.url else None,
    )
    for attempt in refresh.attempts(args.layers, args.retries, args.retry_wait):
        print(
            f"{attempt.layer}: {attempt.rows} rows"
            if attempt.succeeded
            else f"{attempt.layer}: failed"
        )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of changes into silver and bring gold up to date."""
    warehouse = _build_warehouse(spark, args)
    changed_count = incremental.merge_changes(
        warehouse, _read_changes(spark, args), args.number
    )
    group_count = refresh_stale_routes(warehouse, args.min_flights)
    print(f"{changed_count} flights changed, {group_count} route groups recomputed")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a range of months in silver from late-arriving files and bring gold up to date."""
    warehouse = _build_warehouse(spark, args)
    report = incremental.backfill_with_report(
        warehouse, args.deliveries, args.first_month, args.last_month
    )
    group_count = refresh_stale_routes(warehouse, args.min_flights)
    for month, before, after in sorted(
        report.where("rewritten")
        .select(MONTH_COLUMN, "rows_before", "rows_after")
        .collect()
    ):
        print(f"{month:%Y-%m}: from {before} to {after} rows")
    print(f"{group_count} route groups recomputed")
    if rejected_count := warehouse.read(BACKFILL_REJECTS).count():
        print(f"{BACKFILL_REJECTS} holds {rejected_count} refused records")


def _recall(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back delivered files from bronze, silver and gold."""
    warehouse = _build_warehouse(spark, args)
    flight_count = recall_files(
        warehouse,
        spark.range(1).select(F.explode(F.lit(args.files)).alias("file_name")),
    )
    print(
        f"{flight_count} flights recalled, {refresh_stale_routes(warehouse, args.min_flights)} route groups recomputed"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written to silver by a streaming job."""
    print(
        f"{len(appends.compact_silver(_build_warehouse(spark, args), args.rows_per_file))} months rewritten"
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the history of every reported flight from the whole change feed."""
    print(
        f"{load_history(_build_warehouse(spark, args), _read_changes(spark, args))} versions"
    )


def _sketch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the monthly sketches for approx_distinct_services from silver."""
    warehouse = _build_warehouse(spark, args)
    print(f"{load_service_sketches(warehouse, warehouse.read(SILVER))} sketches")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a layer's table to a SQL database."""
    table = LAYER_TABLES[args.layer]
    schema, _, name = (args.table or table).partition(".")
    print(
        f"{database.publish(_build_warehouse(spark, args).read(table), _build_database(args), schema, name)} rows published"
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the row and flight counts for each layer."""
    for layer, size in layer_sizes(_build_warehouse(spark, args)).items():
        print(f"{layer}: {size.rows} rows for {size.flights} flights")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders with table versions that are no longer in use."""
    warehouse = _build_warehouse(spark, args)
    for table in filter(warehouse.exists, ALL_TABLES):
        for folder in warehouse.superseded_folders(table):
            print(folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    read_stream, start_job = STREAM_JOBS[args.job]
    query = start_job(
        _build_warehouse(spark, args),
        read_stream(spark, args.source, args.files_per_batch),
        args.every,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis over a warehouse or a dataset folder."""
    if args.table and not args.warehouse:
        raise SystemExit("--table needs --warehouse")
    warehouse = _build_warehouse(spark, args) if args.warehouse else None
    settings = dict(_parse_setting(ANALYSES[args.name], text) for text in args.settings)
    result = AnalysisInputResolver(spark, warehouse, args.data, args.deliveries).run(
        args.name, **settings
    )
    if args.table:
        print(f"{args.table}: {warehouse.replace(args.table, result)} rows")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _read_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(args.changes)


def _build_database(args: argparse.Namespace) -> database.Database:
    properties = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    if args.driver:
        properties["driver"] = args.driver
    return database.Database(
        args.url, properties, max_connections=args.connections, in_place=args.in_place
    )


def _parse_setting(analysis: Callable, text: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of the matching analysis parameter."""
    name, _, value = text.partition("=")
    parameters = inspect.signature(analysis).parameters
    setting_names = [
        key
        for key, parameter in parameters.items()
        if parameter.default is not parameter.empty
    ]
    if name not in setting_names:
        raise SystemExit(
            f"{analysis.__name__} has no setting {name!r}; it has: {', '.join(setting_names) or 'none'}"
        )
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        date | None: date.fromisoformat,
    }
    return name, converters.get(parameters[name].annotation, str)(value)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Flight on-time records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the analyses that `report` can run.")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--schema-prefix",
            default="",
            help="put before each schema name, such as test_",
        )
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "layers", nargs="*", help="any of bronze, silver and gold; all by default"
    )
    refresh.add_argument("--deliveries", help="folder of CSV files")
    for layer, methods in METHODS.items():
        refresh.add_argument(
            f"--{layer}",
            choices=methods,
            default=methods[0],
            help=f"how to build {layer}",
        )
    refresh.add_argument(
        "--batch-rows",
        type=int,
        default=BATCH_ROWS,
        help="rows per file with --bronze batches",
    )
    refresh.add_argument(
        "--retries", type=int, default=0, help="further tries for a layer that fails"
    )
    refresh.add_argument(
        "--retry-wait",
        type=float,
        default=RETRY_WAIT_SECONDS,
        help="seconds between tries",
    )
    refresh.add_argument(
        "--max-shrink",
        type=float,
        help="refuse a layer that loses more than this share of its rows",
    )

    merge = add_command("merge", _merge)
    merge.add_argument(
        "--changes", required=True, help="Parquet file or folder with the delivery"
    )
    merge.add_argument(
        "--number",
        required=True,
        type=int,
        help="the delivery's number; the same when repeating it",
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("first_month", type=_month, help="yyyy-mm")
    backfill.add_argument("last_month", type=_month, help="yyyy-mm, included")
    backfill.add_argument("--deliveries", required=True, help="folder of CSV files")

    recall = add_command("recall", _recall)
    recall.add_argument(
        "files", nargs="+", help="the files' names, without their folder"
    )

    compact = add_command("compact", _compact)
    compact.add_argument(
        "--rows-per-file",
        type=int,
        default=appends.ROWS_PER_FILE,
        help="most rows in one file",
    )

    for subparser in (refresh, merge, backfill, recall):
        subparser.add_argument(
            "--min-flights",
            type=int,
            default=MIN_FLIGHTS,
            help="smallest route group in gold",
        )

    history = add_command("history", _history)
    history.add_argument(
        "--changes", required=True, help="Parquet folder or glob with all deliveries"
    )

    add_command("sketch", _sketch)

    publish = add_command("publish", _publish)
    publish.add_argument("layer", choices=LAYER_TABLES)
    publish.add_argument(
        "--table", help="schema.table in the database; the layer's own name by default"
    )

    for subparser in (refresh, publish):
        subparser.add_argument(
            "--url",
            required=subparser is publish,
            help="JDBC URL of the database to publish to",
        )
        subparser.add_argument(
            "--driver", help="JDBC driver class, such as org.postgresql.Driver"
        )
        subparser.add_argument(
            "--connections", type=int, default=8, help="most connections open at once"
        )
        subparser.add_argument(
            "--in-place",
            action="store_true",
            help="truncate and insert, without a staging table",
        )

    add_command("status", _status)
    add_command("superseded", _superseded)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, help="folder or glob to watch")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    report = add_command("report", _report, needs_warehouse=False)
    report.add_argument("name", choices=ANALYSES, metavar="name", help="see `list`")
    report.add_argument("--data", help="dataset folder")
    report.add_argument(
        "--deliveries", help="folder of CSV files, for the analyses of files"
    )
    report.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
    )
    output_group = report.add_mutually_exclusive_group()
    output_group.add_argument("--show", type=int, default=20, help="rows to print")
    output_group.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_group.add_argument(
        "--table",
        help="warehouse table to replace with the result, such as gold.worst_airlines",
    )
    return parser
