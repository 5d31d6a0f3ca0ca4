"""Atomic append that enforces a raw table's key constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from upkeep.functions.dates import timestamp_literal
from upkeep.functions.frames import create_literal_df, get_schema_ddl
from upkeep.operators.quality import evaluate_rules
from upkeep.operators.suites import constraints
from upkeep.schemas import RawTable
from upkeep.sources.warehouse import Warehouse


def append_if_valid(
    warehouse: Warehouse,
    table: RawTable,
    df: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append typed rows unless the resulting table would violate a not-null or unique constraint.

    Uses write-audit-publish: rows are staged, validated as written, and published only if they
    pass. Returns one row per constraint with its violation count, whether the write was accepted,
    and the table's row count.
    """
    new_records = df.selectExpr(*table.fields).withColumn(
        "loaded_at", timestamp_literal(run_time)
    )
    staged_parts = warehouse.stage(table.name, new_records).read_as(table.stored_schema)
    combined = warehouse.read(warehouse.parts(table.name).updated(staged_parts))

    report = evaluate_rules({table.name: combined}, constraints(table))
    results = report.collect()
    all_passed = all(result.passed for result in results)
    if all_passed:
        warehouse.publish_parts({table.name: staged_parts})

    row_count = warehouse.read(table.name).select(count("*"))
    return (
        create_literal_df(warehouse.spark, results, get_schema_ddl(report))
        .drop("passed")
        .withColumns(
            {"write_accepted": lit(all_passed), "row_count": row_count.scalar()}
        )
    )
