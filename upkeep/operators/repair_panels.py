"""The dashboard's repair time and cost panels.

All panels except `repair_costs` aggregate the additive columns of `repair_measures`. They give the
same result on repair-level rows and on the output of `roll_up_repairs`, so a job can build many
panels from a single scan of the repairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, isnotnull, when

from upkeep.functions.dates import utc_month
from upkeep.functions.measures import MONEY, sum_counts, sum_money, repair_cost
from upkeep.operators.calendar import fill_months

_MEASURES = (
    "cost",
    "costed",
    "parts",
    "labor",
    "claims",
    "claimed_cost",
    "hours",
    "timed",
)


def repair_costs(repairs: DataFrame) -> DataFrame:
    """Return each selected repair's cost, with the dimensions used by the cost panels."""
    return repairs.withColumn("total_cost", repair_cost()).selectExpr(
        "repair_id",
        "component",
        "severity",
        "service_center",
        "root_cause",
        "warranty_claim AS is_warranty_claim",
        "parts_cost_usd",
        "labor_cost_usd",
        "total_cost",
        "repair_start",
    )


def repair_measures(repairs: DataFrame) -> DataFrame:
    """Project the selected repairs to the dimensions and additive measures used by the panels."""
    derived_cols = {"period_month": utc_month("repair_start"), "cost": repair_cost()}
    return repairs.withColumns(derived_cols).selectExpr(
        "component",
        "root_cause",
        "service_center",
        "period_month",
        "cost",
        "if(cost IS NULL, 0L, 1L) AS costed",
        "parts_cost_usd AS parts",
        "labor_cost_usd AS labor",
        "if(warranty_claim, 1L, 0L) AS claims",
        "if(warranty_claim, cost, NULL) AS claimed_cost",
        "mttr_hours AS hours",
        "if(mttr_hours IS NULL, 0L, 1L) AS timed",
    )


def roll_up_repairs(measures: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate `repair_measures` by ``keys``, for panels that need no other dimension."""
    return measures.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _MEASURES)
    )


def repair_headline(measures: DataFrame) -> DataFrame:
    """Return one row with the mean hours to repair and the total spend.

    The mean is 0 if there are no repairs. A null parts or labor cost counts as 0.
    """
    hours = when(F.count("*") == 0, 0.0).otherwise(_mean("hours", "timed"))
    spend = sum_money("parts") + sum_money("labor")
    return measures.agg(
        hours.alias("avg_mttr_hours"), spend.cast(MONEY).alias("total_repair_cost")
    )


def mttr_by_component(measures: DataFrame) -> DataFrame:
    """Return the mean hours to repair per component, fastest first."""
    return (
        measures.groupBy("component")
        .agg(_mean("hours", "timed").alias("mttr_hours"))
        .orderBy(asc_nulls_last("mttr_hours"), "component")
    )


def cost_kpis(measures: DataFrame) -> DataFrame:
    """Return one row with total spend, mean cost, and the count and cost of warranty claims."""
    return measures.agg(
        sum_money("cost").alias("total_spend"),
        _mean("cost", "costed").alias("avg_cost"),
        sum_counts("claims").alias("warranty_claims"),
        sum_money("claimed_cost").alias("warranty_savings"),
    )


def cost_by_component(measures: DataFrame) -> DataFrame:
    """Return the spend per component, lowest first."""
    return _spend_per(measures, "component").orderBy("total_cost", "component")


def cost_by_root_cause(measures: DataFrame) -> DataFrame:
    """Return the spend per non-null root cause, highest first."""
    return _spend_per(measures, "root_cause").orderBy(desc("total_cost"), "root_cause")


def monthly_repair_spend(measures: DataFrame) -> DataFrame:
    """Return the monthly spend by month-end date, filling gaps in the series with zero."""
    return (
        fill_months(_spend_per(measures, "period_month"))
        .selectExpr("last_day(period_month) AS month_end", "total_cost")
        .orderBy("month_end")
    )


def parts_labor_split(measures: DataFrame) -> DataFrame:
    """Return the total spend on parts and on labor as two rows."""
    totals = measures.agg(
        sum_money("parts").alias("Parts"), sum_money("labor").alias("Labor")
    )
    return totals.unpivot([], ["Parts", "Labor"], "cost_type", "amount")


def cost_by_service_center(measures: DataFrame) -> DataFrame:
    """Return the repair count, spend, mean cost and claims per non-null service center.

    Sorted by spend, highest first. The repair count excludes repairs with a null cost.
    """
    return (
        measures.filter("service_center IS NOT NULL")
        .groupBy("service_center")
        .agg(
            F.sum("costed").alias("total_repairs"),
            sum_money("cost").alias("total_cost"),
            _mean("cost", "costed").alias("avg_cost"),
            F.sum("claims").alias("warranty_claims"),
        )
        .orderBy(desc("total_cost"), "service_center")
    )


def _mean(total: str, count: str) -> Column:
    return expr(f"try_divide(CAST(sum({total}) AS double), sum({count}))")


def _spend_per(measures: DataFrame, group_col: str) -> DataFrame:
    non_null_df = measures.filter(isnotnull(group_col))
    return non_null_df.groupBy(group_col).agg(sum_money("cost").alias("total_cost"))
