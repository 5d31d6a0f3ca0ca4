"""Data quality reports on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from upkeep.functions.frames import union_all
from upkeep.operators import integrity
from upkeep.operators.quality import evaluate_rules
from upkeep.operators.suites import DATA_CONTRACTS, MODEL_TESTS, RAW_CHECKS
from upkeep.plans import checks
from upkeep.plans.guarded_append import append_if_valid
from upkeep.queries.sandbox import Sandbox, dataset_models
from upkeep.schemas import RAW_TABLES, RawTable
from upkeep.session import run_in_parallel
from upkeep.sources.landing import read_feed

_CONTRACTS = {"contract_suites": DATA_CONTRACTS}


def raw_checks(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the daily checks on the raw tables and return the result of each rule."""
    return evaluate_rules(dataset_models(spark, dataset), RAW_CHECKS)


def raw_table_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each raw table's row count and failed daily checks, with the overall status."""
    return checks.check_raw_tables(Sandbox(spark, dataset).warehouse)


def contract_suites(spark: SparkSession, dataset: str) -> DataFrame:
    """Validate the feeds' data contracts and return the stored report."""
    return checks.run_suites(Sandbox(spark, dataset).warehouse, _CONTRACTS).drop(
        "suite"
    )


def contract_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the data contracts evaluated and passed, per table and overall."""
    return checks.quality_gate(
        Sandbox(spark, dataset).warehouse, _CONTRACTS, by="table_name"
    )


def model_tests(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the column tests on the layered models and their sources."""
    return evaluate_rules(dataset_models(spark, dataset), MODEL_TESTS)


def quality_gate(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the pass/fail status of each suite and of all three combined."""
    return checks.quality_gate(Sandbox(spark, dataset).warehouse)


def rule_violations(spark: SparkSession, dataset: str) -> DataFrame:
    """Store and return the records that fail a daily check."""
    return checks.store_violations(Sandbox(spark, dataset).warehouse)


def orphan_references(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events that reference a missing vehicle or fault."""
    return integrity.count_orphan_references(dataset_models(spark, dataset))


def repeated_ids(spark: SparkSession, dataset: str) -> DataFrame:
    """Find duplicate IDs in the deliveries and count the versions of each."""
    landing = Sandbox(spark, dataset, empty=True).land(*RAW_TABLES).landing
    return union_all(
        integrity.find_duplicate_ids(read_feed(spark, landing, table), table)
        for table in RAW_TABLES
    )


def duplicate_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Find faults, repairs and sensor readings that are stored under more than one ID."""
    tables = dataset_models(spark, dataset)
    return union_all(
        integrity.find_duplicate_events(tables[table.name], table)
        for table in RAW_TABLES
        if table.event_time
    )


def enforce_constraints(spark: SparkSession, dataset: str) -> DataFrame:
    """Try appending all parseable landed records to the raw tables as is and report the outcome."""
    sandbox = Sandbox(spark, dataset).land(*RAW_TABLES)

    def try_append(table: RawTable) -> DataFrame:
        parsed_df = read_feed(spark, sandbox.landing, table, strict=True).filter(
            "is_readable"
        )
        return append_if_valid(sandbox.warehouse, table, parsed_df)

    return union_all(run_in_parallel(spark, try_append, RAW_TABLES))
