"""Queries for a dataset's staging views, intermediate views and marts."""

from pyspark.sql import DataFrame, SparkSession

from upkeep.operators import failure_rates, repair_times, vehicle_health
from upkeep.queries.sandbox import dataset_models


def stg_vehicles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the vehicle registry with columns renamed for the layered models."""
    return dataset_models(spark, dataset)["stg_vehicles"]


def stg_fault_codes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return faults that have a vehicle ID and a valid severity."""
    return dataset_models(spark, dataset)["stg_fault_codes"]


def stg_repair_logs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return repairs whose duration is within the valid range."""
    return dataset_models(spark, dataset)["stg_repair_logs"]


def stg_telemetry(spark: SparkSession, dataset: str) -> DataFrame:
    """Return sensor snapshots whose battery health is within the valid range."""
    return dataset_models(spark, dataset)["stg_telemetry"]


def int_vehicle_faults(spark: SparkSession, dataset: str) -> DataFrame:
    """Return valid faults enriched with vehicle attributes and age."""
    return dataset_models(spark, dataset)["int_vehicle_faults"]


def int_repair_enriched(spark: SparkSession, dataset: str) -> DataFrame:
    """Return valid repairs enriched with cost, fault and vehicle attributes."""
    return dataset_models(spark, dataset)["int_repair_enriched"]


def mart_mttr(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate valid repairs' hours, cost and warranty claims by component, severity and month."""
    return dataset_models(spark, dataset)["mart_mttr"]


def mart_failure_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Count valid faults by severity and status per vehicle, component and month."""
    return dataset_models(spark, dataset)["mart_failure_rates"]


def mart_vehicle_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate valid telemetry, faults and repairs per vehicle and month."""
    return dataset_models(spark, dataset)["mart_vehicle_health"]


def mart_anomaly_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return months with fault counts far above the baseline for the vehicle and component."""
    return dataset_models(spark, dataset)["mart_anomaly_alerts"]


def telemetry_monthly(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate sensor readings per vehicle and month."""
    return vehicle_health.telemetry_monthly(stg_telemetry(spark, dataset))


def fault_monthly(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate valid faults per vehicle and month, including months without telemetry."""
    return vehicle_health.fault_monthly(stg_fault_codes(spark, dataset))


def repair_monthly(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate valid repairs per vehicle and month, including months without telemetry."""
    return vehicle_health.repair_monthly(stg_repair_logs(spark, dataset))


def etl_mttr_by_component(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute mean and median hours of all raw repairs per component, severity and month."""
    return repair_times.etl_mttr(dataset_models(spark, dataset)["raw_repair_logs"])


def etl_failure_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the raw fault count and unresolved rate per vehicle, component and month."""
    return failure_rates.etl_failure_rates(
        dataset_models(spark, dataset)["raw_fault_codes"]
    )


def etl_vehicle_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute sensor averages, fault counts and cost per vehicle and month from all raw rows."""
    return vehicle_health.etl_vehicle_health(*_raw_events(spark, dataset))


def etl_vehicle_health_fanout(spark: SparkSession, dataset: str) -> DataFrame:
    """Return `etl_vehicle_health` with cost inflated by join fan-out, to match legacy reports."""
    return vehicle_health.etl_vehicle_health(*_raw_events(spark, dataset), fan_out=True)


def _raw_events(spark: SparkSession, dataset: str) -> list[DataFrame]:
    tables = dataset_models(spark, dataset)
    return [
        tables["raw_telemetry"],
        tables["raw_fault_codes"],
        tables["raw_repair_logs"],
    ]
