"""Battery state of health (SOH): fleet trend, per-vehicle status and battery life projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from upkeep.functions.dates import month_index
from upkeep.functions.measures import mean
from upkeep.schemas import DEGRADED_SOH_PCT


def soh_trend(monthly: DataFrame, threshold: int = DEGRADED_SOH_PCT) -> DataFrame:
    """Average the per-vehicle mean SOH by month, from `telemetry_monthly` or a health mart."""
    soh_col = "avg_battery_soh_pct"
    return (
        monthly.filter("period_month IS NOT NULL")
        .groupBy("period_month")
        .agg(
            mean(soh_col, "double").alias(soh_col),
            (F.sum(soh_col) < count(soh_col) * threshold).alias("below_threshold"),
        )
    )


def battery_status(
    telemetry: DataFrame, threshold: int = DEGRADED_SOH_PCT
) -> DataFrame:
    """Return each vehicle's latest reading and below-threshold history from staged telemetry.

    This is a single order-independent aggregation, so it also works on a streaming DataFrame.
    """
    is_low = col("battery_soh_pct") < threshold
    return (
        telemetry.filter("vehicle_id IS NOT NULL AND recorded_at IS NOT NULL")
        .groupBy("vehicle_id")
        .agg(
            F.max(struct("recorded_at", "telemetry_id", "battery_soh_pct")).alias(
                "latest"
            ),
            count_if(is_low).alias("readings_below"),
            F.min(when(is_low, col("recorded_at"))).alias("first_below_at"),
        )
        .selectExpr(
            "vehicle_id",
            "latest.recorded_at AS last_recorded_at",
            "latest.battery_soh_pct",
            f"latest.battery_soh_pct < {threshold} AS is_degraded",
            "readings_below",
            "first_below_at",
        )
    )


def project_battery_life(
    monthly: DataFrame, threshold: int = DEGRADED_SOH_PCT, min_months: int = 6
) -> DataFrame:
    """Fit a line to each vehicle's `telemetry_monthly` means and project months to the threshold.

    The least-squares sums are integers, in months and hundredths of a percent. A flat series
    therefore has a slope of exactly zero, rather than a rounding error that gives a huge projection.
    """
    sums = (
        monthly.filter("vehicle_id IS NOT NULL AND period_month IS NOT NULL")
        .withColumns(
            {
                "x": month_index("period_month").cast("bigint"),
                "y": expr("CAST(avg_battery_soh_pct * 100 AS bigint)"),
            }
        )
        .groupBy("vehicle_id")
        .agg(
            expr("count(*) AS months_observed"),
            expr("max(period_month) AS last_month"),
            expr("sum(y) AS total"),
            expr("count(*) * max(x) - sum(x) AS reach"),
            expr(
                "CAST(count(*) * sum(x * y) - sum(x) * sum(y) AS decimal(20,0)) AS rise"
            ),
            expr(
                "CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS decimal(20,0)) AS run"
            ),
        )
        .filter(col("months_observed") >= max(min_months, 2))
    )
    # The slope is rise / run, and the fitted value at the last month is numerator / (months * run).
    numerator = "(total * run + rise * reach)"
    margin = f"double({numerator} - {threshold} * 100 * months_observed * run)"
    return sums.selectExpr(
        "vehicle_id",
        "months_observed",
        "last_month",
        "double(rise) / (100 * run) AS slope_pct_per_month",
        f"double({numerator}) / (100 * months_observed * run) AS fitted_soh_pct",
        f"CASE WHEN {margin} <= 0 THEN 0 WHEN rise < 0 THEN {margin} / (-rise * months_observed) "
        "END AS months_to_threshold",
    )
