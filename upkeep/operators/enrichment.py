"""Intermediate models: staged events enriched with vehicle and fault attributes.

The joins have no broadcast hints, because the vehicle table grows with the fleet. In a shuffle
join, adaptive query execution splits a skewed vehicle or fault key across several tasks.
"""

from pyspark.sql import DataFrame

from upkeep.functions.dates import (
    date_key,
    utc_fractional_date_key,
    utc_month,
    whole_years_between,
)
from upkeep.functions.measures import repair_cost


def enrich_faults(faults: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the fault month, vehicle attributes and vehicle age in years to each staged fault."""
    vehicle_cols = [
        "vehicle_model",
        "fleet_id",
        "battery_capacity_kwh",
        "manufactured_date",
    ]
    age = whole_years_between(
        date_key("manufactured_date"), utc_fractional_date_key("occurred_at")
    )
    return faults.join(
        vehicles.select("vehicle_id", *vehicle_cols), "vehicle_id", "left"
    ).select(
        *faults.columns,
        utc_month("occurred_at").alias("fault_month"),
        *vehicle_cols,
        age.alias("vehicle_age_years"),
    )


def enrich_repairs(
    repairs: DataFrame, faults: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add cost, month, fault details and the repaired vehicle's details to each staged repair."""
    fault_details = faults.selectExpr(
        "fault_id", "fault_code", "occurred_at AS fault_occurred_at"
    )
    return with_model_and_fleet(
        repairs.join(fault_details, "fault_id", "left"), vehicles
    ).select(
        *repairs.columns,
        repair_cost().alias("total_repair_cost"),
        utc_month("repair_start").alias("repair_month"),
        "fault_code",
        "fault_occurred_at",
        "vehicle_model",
        "fleet_id",
    )


def with_model_and_fleet(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``vehicle_model`` and ``fleet_id``, both null for an unregistered vehicle."""
    return df.join(
        vehicles.select("vehicle_id", "vehicle_model", "fleet_id"), "vehicle_id", "left"
    )
