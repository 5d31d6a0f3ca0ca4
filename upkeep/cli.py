"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from upkeep.operators.display import format_for_display
from upkeep.operators.quality import rules_from_json
from upkeep.operators.relational import row_counts
from upkeep.operators.selection import Selection
from upkeep.operators.suites import SUITES
from upkeep.plans import (
    adopt,
    checks,
    corrections,
    forecasts,
    layers,
    live_marts,
    refresh,
)
from upkeep.plans.dashboard import refresh_dashboard
from upkeep.plans.etl_marts import refresh_etl_marts
from upkeep.plans.full_load import load_in_full
from upkeep.plans.history import update_vehicle_history
from upkeep.plans.incremental import load_incrementally
from upkeep.plans.publish import publish_tables
from upkeep.plans.replay import replay_corrections
from upkeep.queries.registry import QUERIES
from upkeep.schemas import RAW_TABLES, SEVERITIES, WATERMARKS
from upkeep.session import start_session
from upkeep.sources import exports
from upkeep.sources.database import Database
from upkeep.sources.landing import MissingColumnError
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming.follow import refresh_streaming_tables
from upkeep.streaming.ingest import ingest_new_files

Arguments = argparse.Namespace
Job = Callable[[Warehouse, Arguments], DataFrame | None]

_RAW_TABLES = {table.name: table for table in RAW_TABLES}
_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "--landing": {"required": True, "help": "the folder in which deliveries arrive"},
    "--corrections": {
        "required": True,
        "help": "the folder in which corrections arrive",
    },
    "--dataset": {
        "required": True,
        "help": "a folder with one <table>.parquet per table",
    },
    "--source": {
        "required": True,
        "help": "a folder where <raw table>/*.parquet files arrive",
    },
    "--run-time": {
        **_TIME,
        "help": "the time to stamp on what is written; UTC without a zone",
    },
    "--strict": {
        "action": "store_true",
        "help": "end with an error if a quality rule fails",
    },
    "--suites": {"nargs": "+", "choices": list(SUITES), "default": list(SUITES)},
    "--rules": {
        "type": Path,
        "help": "a JSON file of rules to run instead of the standard suites",
    },
    "--by": {"choices": ["suite", "table_name"], "default": "suite"},
    "--per-fleet": {"action": "store_true", "help": "forecast each fleet on its own"},
    "--components": {"nargs": "*"},
    "--severities": {"nargs": "*", "default": SEVERITIES},
    "--start": {**_TIME, "help": "the earliest fault time"},
    "--end": {**_TIME, "help": "the latest fault time"},
    "--table": {"required": True, "choices": list(_RAW_TABLES)},
    "--format": {"choices": exports.FORMATS, "default": "csv"},
    "--target": {"required": True, "help": "the export's folder"},
    "--connection": {
        "required": True,
        "type": Path,
        "help": "a JSON file: url and JDBC options",
    },
    "statement": {"help": "the SQL to run"},
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand that takes ``--warehouse`` and the given options."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_register_job("adopt", "--dataset")
def _register_tables(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Register existing Parquet tables in the warehouse without copying them."""
    adopt.adopt_tables(warehouse, given.dataset)
    adopt.adopt_watermarks(warehouse, given.dataset)
    return _tables(warehouse, given)


@_register_job("full-load", "--landing", "--run-time")
def _full_load(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Overwrite the raw tables with a full load of the landing files."""
    return load_in_full(warehouse, given.landing, given.run_time)


@_register_job("load", "--landing", "--run-time")
def _load(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Incrementally append new records from unprocessed deliveries."""
    report_df = load_incrementally(warehouse, given.landing, given.run_time)
    return report_df.orderBy(["delivered_on", "table_name"], ascending=[False, True])


@_register_job("ingest", "--landing", "--run-time")
def _ingest(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Incrementally load new landing files with Structured Streaming."""
    report_df = ingest_new_files(warehouse, given.landing, given.run_time)
    return report_df.orderBy(["delivered_on", "table_name"], ascending=[False, True])


@_register_job("follow", "--source")
def _stream_live_tables(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Stream new rows into the live summary, alert and response-time tables."""
    refresh_streaming_tables(warehouse, given.source)
    return _tables(warehouse, given).filter("startswith(table_name, 'live_')")


@_register_job("backfill", "--landing", "--table", "--run-time")
def _backfill(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Backfill late-arriving events that the incremental load skipped."""
    backfilled_df = corrections.backfill(
        warehouse, given.landing, _RAW_TABLES[given.table], given.run_time
    )
    return backfilled_df.groupBy("delivered_on").count()


@_register_job("merge-status", "--landing", "--run-time")
def _merge_status(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Update the stored faults that were resolved or reopened."""
    merged_df = corrections.merge_fault_status(warehouse, given.landing, given.run_time)
    return merged_df.groupBy("merge_action").count()


@_register_job("replay", "--corrections", "--run-time")
def _replay(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Load corrections for rejected records and resolve their dead-letter entries."""
    dead_letters_df = replay_corrections(warehouse, given.corrections, given.run_time)
    return (
        dead_letters_df.groupBy("source_table", "status")
        .count()
        .orderBy("source_table", "status")
    )


@_register_job("history", "--landing")
def _update_vehicle_history(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Update the vehicle registry's change history from new deliveries."""
    history_df = update_vehicle_history(warehouse, given.landing)
    return (
        history_df.groupBy("valid_from").count().orderBy("valid_from", ascending=False)
    )


@_register_job("check-raw", "--strict")
def _check_raw(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Run the daily data quality checks and save the failing records."""
    checks.store_violations(warehouse)
    return checks.check_raw_tables(warehouse, given.strict)


@_register_job("check", "--suites", "--rules", "--by", "--strict")
def _check(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Run data quality suites and save their reports."""
    if given.rules:
        suites = {
            f"checks_{given.rules.stem}": rules_from_json(given.rules.read_text())
        }
    else:
        suites = {name: SUITES[name] for name in given.suites}
    return checks.quality_gate(warehouse, suites, given.strict, given.by)


@_register_job("etl-marts", "--run-time")
def _rebuild_etl_marts(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Rebuild the three ETL marts."""
    return refresh_etl_marts(warehouse, run_time=given.run_time)


@_register_job("live-marts")
def _update_live_marts(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Merge newly loaded records into the failure-rate and vehicle-health marts."""
    return row_counts(
        {
            live_marts.LIVE_FAILURE_RATES: live_marts.update_failure_rates(warehouse),
            live_marts.LIVE_VEHICLE_HEALTH: live_marts.update_vehicle_health(warehouse),
        }
    )


@_register_job("models")
def _build_models(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Build the layered models."""
    return layers.build_layers(warehouse)


@_register_job("forecast", "--per-fleet", "--run-time")
def _forecast(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Forecast the next three months of faults."""
    forecast_fn = (
        forecasts.refresh_fleet_forecast
        if given.per_fleet
        else forecasts.refresh_forecast
    )
    return forecast_fn(warehouse, given.run_time)


@_register_job("dashboard", "--components", "--severities", "--start", "--end")
def _build_dashboard(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Materialize the data for every dashboard panel."""
    selection = Selection(given.components, given.severities, given.start, given.end)
    return refresh_dashboard(warehouse, selection)


@_register_job("daily", "--landing", "--run-time", "--strict")
def _run_daily(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Load new data, run data quality checks and rebuild the ETL marts."""
    return refresh.daily_refresh(warehouse, given.landing, given.run_time, given.strict)


@_register_job("rebuild", "--landing", "--run-time")
def _rebuild(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Rebuild the entire warehouse from the landing files."""
    return refresh.full_rebuild(warehouse, given.landing, given.run_time)


@_register_job("export", "--table", "--format", "--target")
def _export(warehouse: Warehouse, given: Arguments) -> None:
    """Export a raw table as CSV or JSON and print the output folder."""
    df = warehouse.read(given.table)
    print(
        exports.export_table(df, _RAW_TABLES[given.table], given.target, given.format)
    )


@_register_job("publish", "--connection")
def _publish(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Copy the raw tables, layered marts and forecast to a database."""
    options = json.loads(given.connection.read_text())
    return publish_tables(warehouse, Database(options.pop("url"), options))


@_register_job("sql", "statement")
def _run_sql(warehouse: Warehouse, given: Arguments) -> DataFrame:
    """Run SQL against the warehouse tables and models."""
    layers.register_views(warehouse)
    return warehouse.spark.sql(given.statement)


@_register_job("tables")
def _tables(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """List the tables with their row counts."""
    names = sorted({*_RAW_TABLES, *warehouse.names()})
    return row_counts({name: warehouse.read(name) for name in names})


@_register_job("watermarks")
def _list_watermarks(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """List each table's high-water mark."""
    return warehouse.read(WATERMARKS).orderBy("table_name")


@_register_job("stale")
def _list_stale_folders(warehouse: Warehouse, _: Arguments) -> None:
    """Print the folders that are no longer referenced by any table."""
    for folder in warehouse.stale_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="upkeep", description="Fleet maintenance analytics."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    parser.add_argument(
        "--formatted", action="store_true", help="print units and level markers"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as new Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "queries", help="List the named queries and what each returns."
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="see: upkeep queries"
    )
    query_parser.add_argument("--dataset", **_OPTIONS["--dataset"])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:27}{query.__doc__.splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("upkeep").setLevel(logging.INFO)
    spark = spark or start_session()
    try:
        if args.command == "query":
            result = QUERIES[args.name](spark, args.dataset)
        else:
            result = _JOBS[args.command][0](Warehouse(spark, args.warehouse), args)
    except (checks.QualityError, MissingColumnError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        (format_for_display(result) if args.formatted else result).show(
            args.show, truncate=60
        )
    return 0
