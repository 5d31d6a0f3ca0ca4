"""Reliability analyses and forecasts over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from upkeep.operators import (
    battery,
    episodes,
    forecast,
    intervals,
    spikes,
    vehicle_health,
    workshop,
)
from upkeep.operators.failure_rates import monthly_fault_counts
from upkeep.operators.fault_risk import repeat_fault_risk
from upkeep.plans.forecasts import refresh_fleet_forecast, refresh_forecast
from upkeep.queries.models import (
    etl_vehicle_health,
    mart_vehicle_health,
    stg_fault_codes,
    telemetry_monthly,
)
from upkeep.queries.sandbox import Sandbox, dataset_models


def fault_baselines(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the baseline monthly fault count for each vehicle and component."""
    return spikes.fault_baselines(monthly_fault_counts(stg_fault_codes(spark, dataset)))


def clipped_fault_baselines(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute sigma-clipped fault baselines, so that a large spike cannot mask smaller ones."""
    return spikes.sigma_clipped_baselines(
        monthly_fault_counts(stg_fault_codes(spark, dataset))
    )


def trailing_anomaly_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect fault spikes against a trailing one-year baseline."""
    return spikes.trailing_spike_alerts(
        monthly_fault_counts(stg_fault_codes(spark, dataset))
    )


def mart_reconciliation(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the differences between the ETL and layered vehicle-health marts."""
    return vehicle_health.reconcile_marts(
        etl_vehicle_health(spark, dataset), mart_vehicle_health(spark, dataset)
    )


def fleet_scorecard(spark: SparkSession, dataset: str) -> DataFrame:
    """Aggregate battery health, faults and cost per fleet, model and month."""
    models = dataset_models(spark, dataset)
    return vehicle_health.fleet_scorecard(
        models["mart_vehicle_health"], models["stg_vehicles"]
    )


def unrepaired_fault_backlog(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the month-end backlog of unrepaired faults per component."""
    models = dataset_models(spark, dataset)
    return workshop.unrepaired_backlog(
        models["stg_fault_codes"], models["stg_repair_logs"]
    )


def repair_comebacks(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each service center's rate of repairs followed by a new fault within 30 days."""
    models = dataset_models(spark, dataset)
    return workshop.repair_comebacks(
        models["stg_repair_logs"], models["stg_fault_codes"]
    )


def fault_episodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Sessionize faults into episodes, each with its highest severity, repairs and cost."""
    models = dataset_models(spark, dataset)
    return episodes.fault_episodes(models["stg_fault_codes"], models["stg_repair_logs"])


def fault_telemetry_context(spark: SparkSession, dataset: str) -> DataFrame:
    """As-of join each fault to its vehicle's last reported readings and software version."""
    models = dataset_models(spark, dataset)
    return workshop.telemetry_context(
        models["stg_fault_codes"], models["stg_telemetry"]
    )


def software_fault_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute fault rates per component and software version."""
    models = dataset_models(spark, dataset)
    return workshop.software_fault_rates(
        models["stg_fault_codes"], models["stg_telemetry"]
    )


def fault_interval_fit(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each component's time between faults, with the fitted Weibull shape and scale."""
    return intervals.fit_weibull(
        intervals.fault_intervals(stg_fault_codes(spark, dataset))
    )


def battery_life_projection(spark: SparkSession, dataset: str) -> DataFrame:
    """Project when each vehicle's battery will be degraded at its current rate of decline."""
    return battery.project_battery_life(telemetry_monthly(spark, dataset))


def fault_risk_30d(spark: SparkSession, dataset: str) -> DataFrame:
    """Return predicted repeat-fault probabilities and outcomes for the held-out last 30 days."""
    return repeat_fault_risk(*_load_staged_tables(spark, dataset))


def fault_risk_outlook(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict the probability of a repeat fault in the next 30 days."""
    return repeat_fault_risk(*_load_staged_tables(spark, dataset), hold_out=False)


def fault_series(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the monthly fault counts per component used to train the forecast."""
    return forecast.fault_series(dataset_models(spark, dataset)["raw_fault_codes"])


def failure_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Store and return the three-month fault forecast per component."""
    return refresh_forecast(Sandbox(spark, dataset).warehouse)


def fleet_failure_forecast(spark: SparkSession, dataset: str) -> DataFrame:
    """Store and return the three-month fault forecast per fleet and component."""
    return refresh_fleet_forecast(Sandbox(spark, dataset).warehouse)


def risk_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the forecast component-months in each risk tier."""
    raw_faults_df = dataset_models(spark, dataset)["raw_fault_codes"]
    return forecast.risk_summary(forecast.component_forecast(raw_faults_df))


def forecast_backtest(spark: SparkSession, dataset: str) -> DataFrame:
    """Backtest the forecast on each component's last three months."""
    return forecast.backtest(fault_series(spark, dataset))


def _load_staged_tables(spark: SparkSession, dataset: str) -> list[DataFrame]:
    models = dataset_models(spark, dataset)
    names = ("stg_fault_codes", "stg_repair_logs", "stg_telemetry", "stg_vehicles")
    return [models[name] for name in names]
