"""Command-line interface. Run with `python -m tripmart <command>` or through spark-submit.

Each command prints its report and exits with status 1 if a file could not be read or an assertion reported an error.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import GRAINS
from tripmart.plans import build
from tripmart.plans.assertions import POLICIES, TRIP_ASSERTIONS
from tripmart.plans.incremental import (
    DAILY_TABLE,
    IncrementalFact,
    update_daily_summary,
)
from tripmart.plans.rejects import publish_rejected
from tripmart.quality.review import store_failures
from tripmart.quality.suite import Assertion, parse_assertions, run_suite
from tripmart.session import get_or_create_session
from tripmart.sources.datasets import RAW_SCHEMA
from tripmart.sources.landing import build_landing_manifest
from tripmart.sources.loading import (
    FIRST_MONTH,
    RAW_TRIPS,
    load_months,
    find_pending_files,
    raw_table,
)
from tripmart.sources.quarantine import quarantine_month
from tripmart.sources.seeds import load_seed, read_rejected_records
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.demand import maintain_zone_demand
from tripmart.streaming.feeds import Feed
from tripmart.streaming.trips import ingest_raw, maintain_trips, monitor_quality

Arguments = argparse.Namespace

# Registry of built-in queries: every public function taking (spark, data_dir) in a package's `queries` module.
QUERIES = {
    f"{package}.{name}": function
    for package in (
        "sources",
        "plans",
        "operators",
        "functions",
        "quality",
        "reports",
        "learning",
    )
    for name, function in inspect.getmembers(
        import_module(f"tripmart.{package}.queries"), inspect.isfunction
    )
    if function.__module__ == f"tripmart.{package}.queries"
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    spark = get_or_create_session(arguments.master, dict(arguments.conf))
    return int(bool(arguments.command(spark, arguments)))


def load(spark: SparkSession, arguments: Arguments) -> bool:
    """Append new and replaced monthly files to the raw table."""
    warehouse = _open_warehouse(spark, arguments)
    month_range = arguments.first_month, arguments.last_month
    report = load_months(
        arguments.landing,
        raw_table(warehouse),
        *month_range,
        quiet=arguments.quiet_minutes,
    )
    warehouse.raw.register(RAW_TRIPS)
    _print_report(report.by_month(spark))
    return report.has_errors


def pending(spark: SparkSession, arguments: Arguments) -> None:
    """List new and replaced files in the landing directory without opening or loading them."""
    files = find_pending_files(
        build_landing_manifest(spark, arguments.landing),
        raw_table(_open_warehouse(spark, arguments)),
    )
    _print_report(
        files.select("source_month", "file_name", "parts", "empty_parts").orderBy(
            "source_month", "file_name"
        )
    )


def quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Quarantine the rows that the loader rejects from a month's files, along with their invalid values."""
    invalid_values = quarantine_month(
        arguments.landing, arguments.month, _open_warehouse(spark, arguments).raw
    )
    print(
        f"{invalid_values.count()} refused values are stored in the raw layer; the commonest are"
    )
    invalid_values.orderBy(F.desc("n_rows")).show(truncate=False)


def seed(spark: SparkSession, arguments: Arguments) -> None:
    """Load a static CSV file into a raw-layer table and store the rejected records for review."""
    layer = _open_warehouse(spark, arguments).raw
    options = dict(arguments.type), arguments.tolerance, arguments.multi_line
    seed_df = load_seed(arguments.csv, layer, arguments.name, *options)
    print(
        f"{layer.qualified(arguments.name)}: {seed_df.count()} rows of {seed_df.schema.toDDL()}"
    )
    rejected_table = f"{arguments.name}_rejected"
    rejected_df = layer.publish(
        rejected_table, read_rejected_records(spark, arguments.csv, *options)
    )
    print(f"{layer.qualified(rejected_table)}: {rejected_df.count()} records left out")


def refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the staging view and rebuild the four marts."""
    warehouse = _open_warehouse(spark, arguments)
    build.refresh(_resolve_raw_trips_table(warehouse, arguments), warehouse)
    _print_report(build.describe_models(warehouse, build.MARTS))


def test(spark: SparkSession, arguments: Arguments) -> bool:
    """Evaluate assertions on the published models and on any other stored table."""
    warehouse = _open_warehouse(spark, arguments)
    staging_df = build.publish_staging(
        _resolve_raw_trips_table(warehouse, arguments), warehouse.staging
    )
    tables = {
        name: layer.table(name).read()
        for layer in warehouse.layers
        for name in layer.stored_tables()
    }
    models = tables | {build.STAGING_MODEL: staging_df}
    report = run_suite(models, _select_assertions(arguments))
    _print_report(report.to_frame(spark))
    if arguments.store_failures:
        for name in store_failures(report, models, warehouse.staging):
            print(f"evidence is in {warehouse.staging.qualified(name)}")
    return report.has_errors


def tested_build(spark: SparkSession, arguments: Arguments) -> bool:
    """Build and test models in dependency order, skipping the marts if staging has errors."""
    warehouse = _open_warehouse(spark, arguments)
    report = build.build(
        _resolve_raw_trips_table(warehouse, arguments),
        warehouse,
        _select_assertions(arguments),
    )
    _print_report(report.checks.to_frame(spark))
    _print_report(report.to_frame(spark))
    return report.has_errors


def run(spark: SparkSession, arguments: Arguments) -> bool:
    """Run the scheduled pipeline: load, refresh and test."""
    options = (
        arguments.first_month,
        arguments.last_month,
        _select_assertions(arguments),
        arguments.quiet_minutes,
    )
    report = build.run_from_files(
        arguments.landing, _open_warehouse(spark, arguments), *options
    )
    _print_report(report.load.by_month(spark))
    _print_report(report.checks.to_frame(spark))
    return report.load.has_errors or report.checks.has_errors


def rejects(spark: SparkSession, arguments: Arguments) -> None:
    """Store the raw records that staging drops, with their rejection reasons."""
    warehouse = _open_warehouse(spark, arguments)
    rejected_df = publish_rejected(
        spark.table(_resolve_raw_trips_table(warehouse, arguments)), warehouse.staging
    )
    _print_report(rejected_df.groupBy("reason").count().orderBy("reason"))


def merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a batch of raw records into the incremental fact table and update the daily summary."""
    fact = IncrementalFact(
        _open_warehouse(spark, arguments).final, grain=arguments.grain
    )
    periods = fact.merge(spark.read.schema(RAW_SCHEMA).parquet(*arguments.batch))
    update_daily_summary(fact)
    print(
        f"{fact.layer.qualified(fact.name)}: merged records of {len(periods)} periods"
    )


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    warehouse = _open_warehouse(spark, arguments)
    feed = Feed(arguments.feed, arguments.checkpoint, arguments.interval)
    jobs = {
        "ingest": lambda: ingest_raw(
            spark, feed, f"{warehouse.raw.path}/streamed_trips"
        ),
        "trips": lambda: maintain_trips(
            feed, IncrementalFact(warehouse.final, grain=arguments.grain), DAILY_TABLE
        ),
        "quality": lambda: monitor_quality(feed, warehouse.final),
        "demand": lambda: maintain_zone_demand(
            feed, warehouse.final, grain=arguments.grain
        ),
    }
    jobs[arguments.job]().awaitTermination()


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in query, such as reports.top_routes, on a directory of input tables."""
    result_df = QUERIES[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def unused(spark: SparkSession, arguments: Arguments) -> None:
    """List directories left by superseded or abandoned writes for a retention job, without deleting them."""
    for layer in _open_warehouse(spark, arguments).layers:
        for name in layer.stored_tables():
            for folder in layer.table(name).unused_folders():
                print(folder)


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse.at(spark, arguments.warehouse, arguments.schema_prefix)


def _resolve_raw_trips_table(warehouse: Warehouse, arguments: Arguments) -> str:
    if arguments.raw_folder:
        return warehouse.raw.declare("external_trips", arguments.raw_folder, RAW_SCHEMA)
    return arguments.raw_table or warehouse.raw.register(RAW_TRIPS)


def _select_assertions(arguments: Arguments) -> list[Assertion]:
    assertions = (
        parse_assertions(Path(arguments.assertions).read_text())
        if arguments.assertions
        else TRIP_ASSERTIONS
    )
    return POLICIES[arguments.policy](assertions)


def _print_report(report: DataFrame) -> None:
    """Print all rows of a report. Reports are small: one row per file, month, model or assertion."""
    report.show(report.count(), truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    session, warehouse, landing, source, checks, grain = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    session.add_argument("--master", help="Spark master, unless spark-submit gives one")
    session.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="Spark setting, KEY=VALUE",
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="folder that holds the raw, staging and final layers",
    )
    warehouse.add_argument(
        "--schema-prefix",
        default="",
        help="put before the layers' names in the catalog",
    )
    landing.add_argument(
        "--landing", required=True, help="folder of <anything>_<YYYY-MM>.parquet files"
    )
    landing.add_argument("--first-month", default=FIRST_MONTH)
    landing.add_argument("--last-month", help="default: the current month")
    landing.add_argument(
        "--quiet-minutes",
        type=_parse_minutes,
        help="leave files that changed so recently to a later run",
    )
    raw_override = source.add_mutually_exclusive_group()
    raw_override.add_argument(
        "--raw-table", help="catalog table to read instead of the warehouse's raw table"
    )
    raw_override.add_argument(
        "--raw-folder",
        help="Parquet folder to read instead, such as the ingest stream's",
    )
    checks.add_argument(
        "--assertions", help="TOML file to use instead of the standing assertions"
    )
    checks.add_argument("--policy", choices=POLICIES, default="strict")
    grain.add_argument("--grain", choices=GRAINS, default="day", help="of a new table")

    parser = argparse.ArgumentParser(
        prog="tripmart", description="Load, clean, publish and check taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[session, *parents], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("load", load, warehouse, landing)
    add_command("pending", pending, warehouse).add_argument(
        "--landing", required=True, help="folder of the monthly files"
    )
    add_command("refresh", refresh, warehouse, source)
    test_parser = add_command("test", test, warehouse, source, checks)
    test_parser.add_argument(
        "--store-failures",
        action="store_true",
        help="keep the evidence in the staging layer",
    )
    add_command("build", tested_build, warehouse, source, checks)
    add_command("run", run, warehouse, landing, checks)
    add_command("rejects", rejects, warehouse, source)
    add_command("merge", merge, warehouse, grain).add_argument(
        "batch", nargs="+", help="Parquet files of raw records"
    )

    quarantine_parser = add_command("quarantine", quarantine, warehouse)
    quarantine_parser.add_argument("month", help="YYYY-MM")
    quarantine_parser.add_argument(
        "--landing", required=True, help="folder of the monthly files"
    )

    seed_parser = add_command("seed", seed, warehouse)
    seed_parser.add_argument("name")
    seed_parser.add_argument("csv")
    seed_parser.add_argument(
        "--type",
        type=_parse_key_value,
        action="append",
        default=[],
        help="override, COLUMN=TYPE",
    )
    seed_parser.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="share of misfits a guessed type may have",
    )
    seed_parser.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )

    stream_parser = add_command("stream", stream, warehouse, grain)
    stream_parser.add_argument("job", choices=("ingest", "trips", "quality", "demand"))
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="this job's own folder on shared storage"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; default: work off the backlog and end"
    )

    query_parser = add_command("query", query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {func.__doc__.splitlines()[0]}" for name, func in QUERIES.items()
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; default: print its first rows",
    )

    add_command("unused", unused, warehouse)
    return parser
