"""Run data quality suites on a warehouse. Checks never modify or delete the data they validate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr

from upkeep.operators.quality import (
    Rule,
    evaluate_suites,
    summarize,
    find_violating_records,
)
from upkeep.operators.relational import row_counts
from upkeep.operators.suites import RAW_CHECKS, SUITES
from upkeep.plans.layers import warehouse_models
from upkeep.schemas import RAW_TABLES
from upkeep.sources.warehouse import Warehouse


class QualityError(RuntimeError):
    """Raised when a data quality rule fails in strict mode."""


def run_suites(
    warehouse: Warehouse,
    suites: Mapping[str, Sequence[Rule]] = SUITES,
    strict: bool = False,
) -> DataFrame:
    """Evaluate the suites, store each report under its suite name, and return the reports.

    By default, failed rules are only reported. If ``strict`` is set, failures raise `QualityError`
    after the reports have been stored.
    """
    report = evaluate_suites(warehouse_models(warehouse), suites)
    staged_parts = warehouse.stage("quality_reports", report, by="suite")
    warehouse.publish({suite: staged_parts.only([suite]) for suite in suites})

    stored_report = warehouse.read(staged_parts)
    if strict and (failures := stored_report.filter("NOT passed").collect()):
        lines = (
            f"{f.table_name}.{f.column_name} {f.rule}: {f.violations}" for f in failures
        )
        raise QualityError("Rules with violations:\n" + "\n".join(sorted(set(lines))))
    return stored_report


def quality_gate(
    warehouse: Warehouse,
    suites: Mapping[str, Sequence[Rule]] = SUITES,
    strict: bool = False,
    by: str = "suite",
) -> DataFrame:
    """Run the suites and count evaluated and passed rules per ``suite`` or ``table_name``."""
    return summarize(run_suites(warehouse, suites, strict), by)


def check_raw_tables(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Run the daily checks; return row and failure counts per raw table, and the overall status."""
    tables = warehouse.tables()
    report = run_suites(warehouse, {"raw_checks": RAW_CHECKS}, strict)
    failures = report.groupBy("table_name").agg(
        expr("count_if(NOT passed) AS failed_checks"),
        F.sum("violations").alias("violations"),
    )
    table_counts = row_counts({table.name: tables[table.name] for table in RAW_TABLES})
    all_passed = report.select(bool_and("passed"))
    return table_counts.join(failures, "table_name").withColumn(
        "all_passed", all_passed.scalar()
    )


def store_violations(
    warehouse: Warehouse, rules: Sequence[Rule] = RAW_CHECKS
) -> DataFrame:
    """Overwrite ``rule_violations`` with the records that violate a row-level rule, for review."""
    violations = find_violating_records(warehouse_models(warehouse), rules)
    return warehouse.replace("rule_violations", violations)
