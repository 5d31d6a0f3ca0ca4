"""Repair response times for severe faults, computed from the fault and repair streams.

A repair may arrive before its fault or any time after it. They are matched by a stream-stream inner
join with state keyed by ``fault_id``, so a batch looks up only its own IDs. An outer join would
need a watermark to bound that delay; instead, each fault is also unioned in without a repair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, unix_micros

from upkeep.functions.dates import HOUR_MICROS, utc_month
from upkeep.plans.layout import merge_totals
from upkeep.schemas import SEVERE
from upkeep.sources.warehouse import Parts, Warehouse
from upkeep.streaming.runner import run_exactly_once

REPAIR_RESPONSE_TABLE = "live_repair_response"

_FAULT_COLUMNS = (
    "fault_id",
    "vehicle_id",
    "component",
    "severity",
    "occurred_at",
    "period_month",
)


def follow_repair_response(
    warehouse: Warehouse, raw_faults: DataFrame, raw_repairs: DataFrame
) -> None:
    """Update the repair count and first repair start of each critical or high-severity fault."""
    faults = (
        raw_faults.filter(col("severity").isin(*SEVERE) & isnotnull("occurred_at"))
        .withColumn("period_month", utc_month("occurred_at"))
        .select(*_FAULT_COLUMNS)
    )
    repairs = raw_repairs.select("fault_id", "repair_start").dropna()
    matched_faults = (
        faults.join(repairs, "fault_id")
        .filter("repair_start >= occurred_at")
        .selectExpr(
            *_FAULT_COLUMNS, "1L AS repairs", "repair_start AS first_repair_start"
        )
    )

    def merge_batch(batch_df: DataFrame, _: int) -> dict[str, Parts]:
        existing_parts = warehouse.find(REPAIR_RESPONSE_TABLE)
        aggregations = {"first_repair_start": "min"}
        merged_parts = merge_totals(
            warehouse,
            REPAIR_RESPONSE_TABLE,
            existing_parts,
            batch_df,
            _FAULT_COLUMNS,
            _finalize_response_metrics,
            aggregations,
        )
        return {REPAIR_RESPONSE_TABLE: merged_parts}

    run_exactly_once(
        warehouse,
        REPAIR_RESPONSE_TABLE,
        matched_faults.unionByName(faults, allowMissingColumns=True),
        merge_batch,
    )


def read_repair_response(warehouse: Warehouse) -> DataFrame:
    """Return one row per severe fault, with its repair count and hours to first repair."""
    return warehouse.read(REPAIR_RESPONSE_TABLE).drop("period_month")


def _finalize_response_metrics(totals: DataFrame) -> DataFrame:
    response_micros = unix_micros("first_repair_start") - unix_micros("occurred_at")
    return totals.fillna(0, ["repairs"]).withColumn(
        "response_hours", response_micros / HOUR_MICROS
    )
