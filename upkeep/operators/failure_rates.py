"""Monthly marts of fault counts per vehicle and component.

The "failure rate" is the share of faults that are still open. A fault whose status is unknown is
neither open nor resolved, but counts in the total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from upkeep.functions.dates import (
    date_key,
    utc_fractional_date_key,
    utc_month,
    whole_years_between,
)
from upkeep.functions.measures import is_critical, percentage, safe_divide
from upkeep.schemas import SEVERITIES

RATE_KEYS = ("vehicle_id", "component", "period_month")


def status_counts(raw_faults: DataFrame) -> DataFrame:
    """Compute the counts for `etl_failure_rates`. They are additive across batches of faults."""
    return raw_faults.groupBy(
        "vehicle_id", "component", utc_month("occurred_at").alias("period_month")
    ).agg(
        count("*").alias("fault_count"),
        count_if(is_critical()).alias("critical_count"),
        count_if("resolved").alias("resolved_count"),
        count_if(expr("NOT resolved")).alias("open_count"),
    )


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add ``failure_rate_pct`` to the output of `status_counts`."""
    return counts.withColumn(
        "failure_rate_pct", percentage(col("open_count"), col("fault_count"))
    )


def etl_failure_rates(raw_faults: DataFrame) -> DataFrame:
    """Compute counts and failure rate per vehicle, component and month, over all faults."""
    return with_failure_rate(status_counts(raw_faults)).drop("open_count")


def monthly_fault_counts(faults: DataFrame) -> DataFrame:
    """Count total and critical faults per vehicle, component and month for spike detection."""
    return faults.groupBy(
        "vehicle_id", "component", utc_month("occurred_at").alias("period_month")
    ).agg(
        count("*").alias("total_faults"),
        count_if(is_critical()).alias("critical_faults"),
    )


def failure_rates_mart(faults: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate staged faults into counts by severity and status, open rate and mean vehicle age.

    Vehicle age only depends on the day of a fault, so faults are pre-aggregated by day before the
    join to vehicles. Even a vehicle with many faults then contributes few rows to the join.
    """
    conditions = {
        "total_faults": "true",
        **{f"{severity}_faults": f"severity = '{severity}'" for severity in SEVERITIES},
        "resolved_faults": "is_resolved",
        "open_faults": "NOT is_resolved",
    }
    daily_counts = faults.groupBy(
        "vehicle_id",
        "component",
        utc_month("occurred_at").alias("period_month"),
        utc_fractional_date_key("occurred_at").alias("day"),
    ).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    vehicle_dim = vehicles.withColumn("made", date_key("manufactured_date"))

    age = whole_years_between(col("made"), col("day"))
    total = F.sum("total_faults")
    age_sum = F.sum(age * col("total_faults")).cast("decimal(20,0)")
    return (
        daily_counts.join(vehicle_dim, "vehicle_id", "left")
        .groupBy("vehicle_id", "vehicle_model", "fleet_id", "component", "period_month")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in conditions),
            percentage(F.sum("open_faults"), total).alias("open_rate_pct"),
            # Within a vehicle and month, ages are either all null or all non-null.
            safe_divide(age_sum, total, "decimal(6,1)").alias("avg_vehicle_age_years"),
        )
    )
