"""Monthly marts of the mean time to repair (MTTR), with an exact median.

The grouping keys have low cardinality, so each group can be very large. Repairs are therefore first
counted per distinct duration, in parallel and mostly map-side, and the median is computed from that
histogram. Its size depends on the hours' two-decimal precision, not on the number of repairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from upkeep.functions.dates import utc_month
from upkeep.functions.measures import MONEY, mean, safe_divide, repair_cost

MTTR_KEYS = ("component", "severity", "period_month")


def etl_mttr(raw_repairs: DataFrame) -> DataFrame:
    """Compute the mean and median hours of all raw repairs by component, severity and month."""
    return (
        _hours_histogram(raw_repairs)
        .groupBy(*MTTR_KEYS)
        .agg(*_mean_and_median(), F.sum("repairs").alias("total_repairs"))
    )


def mttr_mart(repairs: DataFrame) -> DataFrame:
    """Aggregate staged repair hours, cost and warranty claims by component, severity and month."""
    histogram = _hours_histogram(
        repairs,
        F.sum(repair_cost()).cast(MONEY).alias("cost"),
        count(repair_cost()).alias("costed"),
        count_if("is_warranty_claim").alias("claims"),
    )
    total_cost = F.sum("cost").cast(MONEY)
    return histogram.groupBy(*MTTR_KEYS).agg(
        *_mean_and_median(),
        F.min("mttr_hours").alias("min_mttr_hours"),
        F.max("mttr_hours").alias("max_mttr_hours"),
        F.sum("repairs").alias("total_repairs"),
        total_cost.alias("total_cost"),
        safe_divide(total_cost, F.sum("costed"), MONEY).alias("avg_repair_cost"),
        F.sum("claims").alias("warranty_claims"),
    )


def _hours_histogram(repairs: DataFrame, *measures: Column) -> DataFrame:
    """Count repairs per group and duration. ``is_middle`` flags the one or two median values."""
    window = Window.partitionBy(*MTTR_KEYS).orderBy("mttr_hours")
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        repairs.withColumn("period_month", utc_month("repair_start"))
        .groupBy(*MTTR_KEYS, "mttr_hours")
        .agg(count("*").alias("repairs"), count("mttr_hours").alias("timed"), *measures)
        .withColumns(
            {
                "so_far": F.sum("timed").over(running),
                "whole": F.sum("timed").over(unbounded),
            }
        )
        .withColumn(
            "is_middle", expr("whole BETWEEN 2 * (so_far - timed) AND 2 * so_far")
        )
    )


def _mean_and_median() -> list[Column]:
    total_hours = expr("CAST(sum(mttr_hours * timed) AS decimal(20,2))")
    return [
        safe_divide(total_hours, F.sum("timed"), "decimal(8,2)").alias(
            "avg_mttr_hours"
        ),
        mean(expr("if(is_middle, mttr_hours, NULL)"), "decimal(8,2)").alias(
            "median_mttr_hours"
        ),
    ]
