"""Monthly marts of each vehicle's sensor readings, faults and repairs.

Every input is aggregated to one row per vehicle and month before joining. The joins then reuse the
partitioning of those aggregates, and vehicles that report frequently do not cause skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from upkeep.functions.dates import utc_month
from upkeep.functions.measures import (
    MONEY,
    is_critical,
    mean,
    sum_money,
    safe_divide,
    repair_cost,
)
from upkeep.operators.enrichment import with_model_and_fleet
from upkeep.schemas import DEGRADED_SOH_PCT

HEALTH_KEYS = ["vehicle_id", "period_month"]

# Sensors averaged by each mart family, mapped to the data type of their mean.
ETL_SENSORS = {
    "battery_soh_pct": "decimal(5,2)",
    "battery_temp_c": "decimal(5,1)",
    "motor_temp_c": "decimal(5,1)",
}
STAGED_SENSORS = {**ETL_SENSORS, "regen_efficiency_pct": "decimal(5,1)"}

TELEMETRY_MONTHLY_COLUMNS = (
    *HEALTH_KEYS,
    "avg_battery_soh_pct",
    "min_battery_soh_pct",
    "avg_battery_temp_c",
    "avg_motor_temp_c",
    "avg_regen_efficiency_pct",
    "max_charge_cycles",
    "has_pending_ota",
)
ETL_HEALTH_COLUMNS = (
    *HEALTH_KEYS,
    *(f"avg_{sensor}" for sensor in ETL_SENSORS),
    "total_fault_count",
    "total_repair_cost",
)


def raw_sensor_totals(raw_telemetry: DataFrame) -> DataFrame:
    """Compute the snapshot count and each sensor's sum and count per vehicle and month."""
    return _sensor_totals(
        raw_telemetry, ETL_SENSORS, count("*").alias("telemetry_rows")
    )


def staged_sensor_totals(telemetry: DataFrame) -> DataFrame:
    """Compute sensor sums, counts, min/max values and the OTA flag per vehicle and month."""
    return _sensor_totals(
        telemetry,
        STAGED_SENSORS,
        F.min("battery_soh_pct").alias("min_battery_soh_pct"),
        F.max("charge_cycles").alias("max_charge_cycles"),
        bool_or("ota_update_pending").alias("has_pending_ota"),
    )


def with_sensor_means(totals: DataFrame, sensors: Mapping[str, str]) -> DataFrame:
    """Add a rounded mean column for each sensor, computed from its sum and count."""
    return totals.withColumns(
        {
            f"avg_{sensor}": safe_divide(f"sum_{sensor}", f"count_{sensor}", data_type)
            for sensor, data_type in sensors.items()
        }
    )


def telemetry_monthly(telemetry: DataFrame) -> DataFrame:
    """Summarize staged telemetry per vehicle and month."""
    summary = with_sensor_means(staged_sensor_totals(telemetry), STAGED_SENSORS)
    return summary.select(*TELEMETRY_MONTHLY_COLUMNS)


def fault_monthly(faults: DataFrame) -> DataFrame:
    """Count total and critical faults per vehicle and month."""
    return _group_by_vehicle_month(faults, "occurred_at").agg(
        count("*").alias("total_faults"),
        count_if(is_critical()).alias("critical_faults"),
    )


def repair_monthly(repairs: DataFrame) -> DataFrame:
    """Compute repair cost, mean repair hours and repair count per vehicle and start month."""
    return _group_by_vehicle_month(repairs, "repair_start").agg(
        F.sum(repair_cost()).cast(MONEY).alias("total_repair_cost"),
        mean("mttr_hours", "decimal(8,2)").alias("avg_mttr_hours"),
        count("*").alias("total_repairs"),
    )


def vehicle_health_mart(
    telemetry: DataFrame, faults: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Build a scorecard from the staged tables for each vehicle and month with telemetry."""
    fault_stats = fault_monthly(faults)
    repair_stats = repair_monthly(repairs)
    measure_cols = {*fault_stats.columns, *repair_stats.columns} - set(HEALTH_KEYS)
    return (
        telemetry_monthly(telemetry)
        .join(fault_stats, HEALTH_KEYS, "left")
        .join(repair_stats, HEALTH_KEYS, "left")
        .fillna(0, sorted(measure_cols))
    )


def fault_costs(raw_faults: DataFrame, raw_repairs: DataFrame) -> DataFrame:
    """Aggregate faults and repair costs per vehicle and fault month, regardless of repair date."""
    cost_per_fault = raw_repairs.groupBy("fault_id").agg(
        F.sum(repair_cost()).alias("cost")
    )
    return _group_by_vehicle_month(
        raw_faults.join(cost_per_fault, "fault_id", "left"), "occurred_at"
    ).agg(
        count("*").alias("total_fault_count"),
        sum_money("cost").alias("total_repair_cost"),
    )


def etl_vehicle_health(
    raw_telemetry: DataFrame,
    raw_faults: DataFrame,
    raw_repairs: DataFrame,
    fan_out: bool = False,
) -> DataFrame:
    """Compute unfiltered sensor means, fault counts and costs per vehicle-month with telemetry.

    Legacy reports joined the three tables at row level, which counts each repair once per snapshot
    in the month. ``fan_out`` reproduces that inflated cost by multiplying by the snapshot count,
    and adds that count as ``telemetry_rows``.
    """
    mart = (
        with_sensor_means(raw_sensor_totals(raw_telemetry), ETL_SENSORS)
        .join(fault_costs(raw_faults, raw_repairs), HEALTH_KEYS, "left")
        .fillna(0, ["total_fault_count", "total_repair_cost"])
    )
    if not fan_out:
        return mart.select(*ETL_HEALTH_COLUMNS)
    inflated_cost = expr("CAST(total_repair_cost * telemetry_rows AS decimal(28,2))")
    return mart.withColumn("total_repair_cost", inflated_cost).select(
        *ETL_HEALTH_COLUMNS, "telemetry_rows"
    )


def reconcile_marts(etl_mart: DataFrame, layered_mart: DataFrame) -> DataFrame:
    """Return the vehicle-months where `etl_vehicle_health` and `vehicle_health_mart` differ."""
    etl_metrics = etl_mart.dropna(subset=HEALTH_KEYS).selectExpr(
        *HEALTH_KEYS,
        "avg_battery_soh_pct AS etl_soh_pct",
        "total_fault_count AS etl_faults",
        "total_repair_cost AS etl_cost",
    )
    layered_metrics = layered_mart.selectExpr(
        *HEALTH_KEYS,
        "avg_battery_soh_pct AS layered_soh_pct",
        "total_faults AS layered_faults",
        "total_repair_cost AS layered_cost",
    )
    metrics = ("soh_pct", "faults", "cost")
    metrics_match = " AND ".join(
        f"etl_{metric} <=> layered_{metric}" for metric in metrics
    )
    return (
        etl_metrics.join(layered_metrics, HEALTH_KEYS, "left")
        .filter(f"NOT ({metrics_match})")
        .selectExpr(
            *HEALTH_KEYS,
            "if(layered_faults IS NULL, 'etl_only', 'different') AS status",
            *(
                f"{prefix}_{metric}"
                for metric in metrics
                for prefix in ("etl", "layered")
            ),
        )
    )


def fleet_scorecard(health_mart: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate `vehicle_health_mart` by fleet, model and month, weighting vehicles equally."""
    return (
        with_model_and_fleet(health_mart.dropna(subset=HEALTH_KEYS), vehicles)
        .groupBy("fleet_id", "vehicle_model", "period_month")
        .agg(
            count("*").alias("vehicles"),
            count_if(col("avg_battery_soh_pct") < DEGRADED_SOH_PCT).alias(
                "degraded_vehicles"
            ),
            mean("avg_battery_soh_pct", "double").alias("avg_battery_soh_pct"),
            F.sum("total_faults").alias("total_faults"),
            F.sum("critical_faults").alias("critical_faults"),
            F.sum("total_repairs").alias("total_repairs"),
            sum_money("total_repair_cost").alias("total_repair_cost"),
        )
        .withColumn("faults_per_vehicle", expr("total_faults / vehicles"))
    )


def _group_by_vehicle_month(df: DataFrame, timestamp_col: str) -> GroupedData:
    return df.groupBy("vehicle_id", utc_month(timestamp_col).alias("period_month"))


def _sensor_totals(
    telemetry: DataFrame, sensors: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    totals = (
        expr(f"{agg}({s}) AS {agg}_{s}") for s in sensors for agg in ("sum", "count")
    )
    return _group_by_vehicle_month(telemetry, "recorded_at").agg(*totals, *extra_aggs)
