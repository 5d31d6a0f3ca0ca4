"""Dashboard panels for faults.

Most panels only sum the columns of `fault_measures`. They give the same result on one row per
fault and on the output of `roll_up_faults`, so a job that builds many panels can scan faults once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    struct,
    when,
)

from upkeep.functions.dates import format_utc_minute, utc_month
from upkeep.functions.measures import sum_counts, is_critical
from upkeep.operators.calendar import fill_months
from upkeep.operators.relational import rank_top_n
from upkeep.operators.repair_panels import repair_headline
from upkeep.schemas import SEVERE

_MEASURES = ("faults", "critical_faults", "resolved_faults")


def fault_measures(faults: DataFrame) -> DataFrame:
    """Project the selected faults to the dimensions and additive measures used by the panels."""
    one, zero = expr("1L"), expr("0L")
    return faults.select(
        "vehicle_id",
        "component",
        "severity",
        utc_month("occurred_at").alias("period_month"),
        one.alias("faults"),
        when(is_critical(), one).otherwise(zero).alias("critical_faults"),
        when(col("resolved"), one).otherwise(zero).alias("resolved_faults"),
    )


def roll_up_faults(measures: DataFrame, *keys: str) -> DataFrame:
    """Sum `fault_measures` by ``keys``, for panels that need no other dimension."""
    return measures.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _MEASURES)
    )


def faults_per(measures: DataFrame, column: str) -> DataFrame:
    """Count faults per non-null value of ``column``, highest count first."""
    return _count_per(measures, column).orderBy(desc("faults"), column)


def monthly_fault_trend(measures: DataFrame) -> DataFrame:
    """Count faults per month, labelled by month-end date, with gaps zero-filled."""
    return (
        fill_months(_count_per(measures, "period_month"))
        .selectExpr("last_day(period_month) AS month_end", "faults")
        .orderBy("month_end")
    )


def top_vehicles(measures: DataFrame, size: int = 10) -> DataFrame:
    """Return the vehicles with the most faults, breaking ties by lowest id."""
    order = [desc("faults"), asc("vehicle_id")]
    return rank_top_n(_count_per(measures, "vehicle_id"), order, size)


def fault_headline(measures: DataFrame) -> DataFrame:
    """Return one row of fault counts, affected vehicles, critical share and resolution rate."""
    return measures.agg(
        sum_counts("faults").alias("total_faults"),
        count_distinct("vehicle_id").alias("vehicles"),
        sum_counts("critical_faults").alias("critical_faults"),
        expr("100 * sum(critical_faults) / sum(faults) AS critical_share_pct"),
        expr(
            "coalesce(100 * sum(resolved_faults) / sum(faults), 0) AS resolution_rate_pct"
        ),
    )


def headline_kpis(measures: DataFrame, repair_measures: DataFrame) -> DataFrame:
    """Return one row with the columns of `fault_headline`, then those of `repair_headline`."""
    fault_kpis = fault_headline(measures)
    repair_kpis = repair_headline(repair_measures).select(struct("*"))
    return fault_kpis.withColumn("repairs", repair_kpis.scalar()).select(
        *fault_kpis.columns, "repairs.*"
    )


def recent_severe_faults(raw_faults: DataFrame, size: int = 20) -> DataFrame:
    """Return the latest critical or high faults, with timestamps formatted to the minute.

    Dashboard filters do not apply.
    """
    severe_faults = raw_faults.filter(col("severity").isin(*SEVERE))
    order = [desc_nulls_last("occurred_at"), asc("fault_id")]
    return rank_top_n(severe_faults, order, size).select(
        "rank_no",
        format_utc_minute("occurred_at").alias("occurred_at"),
        "vehicle_id",
        "component",
        "fault_code",
        "description",
        "severity",
        "resolved",
    )


def _count_per(measures: DataFrame, column: str) -> DataFrame:
    non_null = measures.filter(isnotnull(column))
    return non_null.groupBy(column).agg(F.sum("faults").alias("faults"))
