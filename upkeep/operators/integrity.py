"""Data integrity checks: orphaned foreign keys, duplicate ids and duplicate events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from upkeep.functions.frames import union_all
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY, VEHICLES, RawTable

# (child, parent) pairs, where the child table references the parent's primary key.
_FOREIGN_KEYS = (
    (FAULTS, VEHICLES),
    (REPAIRS, VEHICLES),
    (TELEMETRY, VEHICLES),
    (REPAIRS, FAULTS),
)


def count_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and orphaned references for each foreign key in the raw tables."""
    return union_all(
        _check_foreign_key(tables, child, parent) for child, parent in _FOREIGN_KEYS
    )


def find_duplicate_ids(records: DataFrame, table: RawTable) -> DataFrame:
    """Return duplicate ids among readable records, with record, delivery and version counts."""
    payload = struct(*list(table.fields)[1:])
    return (
        records.filter(f"is_readable AND {table.key} IS NOT NULL")
        .groupBy(col(table.key).alias("record_id"))
        .agg(
            count("*").alias("records"),
            count_distinct("delivered_on").alias("deliveries"),
            count_distinct(payload).alias("versions"),
        )
        .filter("records > 1")
        .select(lit(table.name).alias("source_table"), "*")
    )


def find_duplicate_events(df: DataFrame, table: RawTable) -> DataFrame:
    """Return events stored under multiple ids, which every mart would count more than once.

    Rows are duplicates if they have a non-null vehicle and event time, and match on every source
    column except the id.
    """
    return (
        df.dropna(subset=["vehicle_id", table.event_time])
        .groupBy(*list(table.fields)[1:])
        .agg(
            F.min(table.key).alias("first_id"),
            F.max(table.key).alias("last_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "vehicle_id",
            f"{table.event_time} AS event_time",
            "first_id",
            "last_id",
            "copies",
        )
    )


def _check_foreign_key(
    tables: Mapping[str, DataFrame], child: RawTable, parent: RawTable
) -> DataFrame:
    """Count null and orphaned references, pre-aggregating by key to avoid join skew."""
    key = parent.key
    parent_keys = tables[parent.name].selectExpr(key, "true AS is_known")
    is_orphan = f"{key} IS NOT NULL AND is_known IS NULL"
    return (
        tables[child.name]
        .groupBy(key)
        .agg(count("*").alias("uses"))
        .join(parent_keys, key, "left")
        .selectExpr(
            f"'{child.name}' AS table_name",
            f"'{key}' AS column_name",
            "coalesce(sum(uses), 0) AS total_rows",
            f"coalesce(sum(uses) FILTER (WHERE {key} IS NULL), 0) AS null_rows",
            f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_values",
        )
    )
