"""Queries for individual dashboard panels. Most take a `Selection` of filters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit

from upkeep.functions.frames import union_all
from upkeep.operators import (
    alert_panels,
    fault_panels,
    repair_panels,
    selection,
    summaries,
)
from upkeep.operators.battery import soh_trend
from upkeep.operators.display import display_cells
from upkeep.operators.failure_rates import monthly_fault_counts
from upkeep.operators.overview import overview
from upkeep.operators.selection import Selection
from upkeep.operators.spikes import spike_alerts
from upkeep.queries.models import (
    mart_anomaly_alerts,
    stg_fault_codes,
    stg_repair_logs,
    telemetry_monthly,
)
from upkeep.queries.sandbox import Sandbox
from upkeep.schemas import FAULTS, REPAIRS, SEVERE
from upkeep.sources.tables import load_dataset

DEFAULT_SELECTION = Selection()

# A saved filter: severe faults of the high-voltage system in the first half of 2024.
HIGH_VOLTAGE_REVIEW = Selection(
    components=("traction_battery", "charge_inlet", "drive_inverter"),
    severities=SEVERE,
    start=datetime(2024, 1, 1),
    end=datetime(2024, 6, 30),
)


def filter_domain(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the components and dates available as filter options."""
    return selection.filter_domain(load_dataset(spark, dataset)[FAULTS.name])


def slice_faults(
    spark: SparkSession, dataset: str, chosen: Selection = HIGH_VOLTAGE_REVIEW
) -> DataFrame:
    """Return the faults that match the selected filters."""
    return selection.select_faults(load_dataset(spark, dataset)[FAULTS.name], chosen)


def slice_repairs(
    spark: SparkSession, dataset: str, chosen: Selection = HIGH_VOLTAGE_REVIEW
) -> DataFrame:
    """Return the repairs for the selected components."""
    tables = load_dataset(spark, dataset)
    return selection.select_repairs(tables[REPAIRS.name], tables[FAULTS.name], chosen)


def dashboard_filtered(
    spark: SparkSession, dataset: str, chosen: Selection = HIGH_VOLTAGE_REVIEW
) -> DataFrame:
    """Return the main fault and repair panels for the selected filters as one DataFrame."""
    tables = load_dataset(spark, dataset)
    return overview(tables[FAULTS.name], tables[REPAIRS.name], chosen)


def headline_kpis(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the KPIs shown at the top of the dashboard."""
    return fault_panels.headline_kpis(
        _faults(spark, dataset, chosen),
        _selected_repair_measures(spark, dataset, chosen),
    )


def monthly_fault_trend(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count faults per month, filling in missing months."""
    return fault_panels.monthly_fault_trend(_faults(spark, dataset, chosen))


def severity_breakdown(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count faults per severity."""
    return fault_panels.faults_per(_faults(spark, dataset, chosen), "severity")


def faults_by_component(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count faults per component."""
    return fault_panels.faults_per(_faults(spark, dataset, chosen), "component")


def top_vehicles(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the ten vehicles with the most faults."""
    return fault_panels.top_vehicles(_faults(spark, dataset, chosen))


def recent_severe_faults(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the twenty most recent severe faults."""
    return fault_panels.recent_severe_faults(load_dataset(spark, dataset)[FAULTS.name])


def battery_soh_trend(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the fleet's battery state of health per month."""
    return soh_trend(telemetry_monthly(spark, dataset))


def mttr_by_component(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the mean time to repair per component, in hours."""
    return repair_panels.mttr_by_component(
        _selected_repair_measures(spark, dataset, chosen)
    )


def repair_costs(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the cost of each repair, ordered by start time."""
    costs = repair_panels.repair_costs(slice_repairs(spark, dataset, chosen))
    return costs.orderBy(asc_nulls_last("repair_start"), "repair_id")


def cost_kpis(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the KPIs shown at the top of the cost analysis."""
    return repair_panels.cost_kpis(_selected_repair_measures(spark, dataset, chosen))


def cost_by_component(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return repair costs per component."""
    return repair_panels.cost_by_component(
        _selected_repair_measures(spark, dataset, chosen)
    )


def cost_by_root_cause(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return repair costs per root cause."""
    return repair_panels.cost_by_root_cause(
        _selected_repair_measures(spark, dataset, chosen)
    )


def monthly_repair_spend(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return repair spend per month, filling in missing months."""
    return repair_panels.monthly_repair_spend(
        _selected_repair_measures(spark, dataset, chosen)
    )


def parts_labor_split(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return repair spend split into parts and labor."""
    return repair_panels.parts_labor_split(
        _selected_repair_measures(spark, dataset, chosen)
    )


def cost_by_service_center(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return repair workload and spend per service center."""
    return repair_panels.cost_by_service_center(
        _selected_repair_measures(spark, dataset, chosen)
    )


def alert_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Count fault-spike alerts per level."""
    counts = monthly_fault_counts(stg_fault_codes(spark, dataset))
    return alert_panels.alert_summary(spike_alerts(counts))


def top_anomalies(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the twenty highest-scoring fault spikes."""
    return alert_panels.top_anomalies(mart_anomaly_alerts(spark, dataset))


def alert_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Return all fault-spike alerts formatted for display, ordered by descending z-score."""
    alerts = alert_panels.alert_table(mart_anomaly_alerts(spark, dataset))
    return alerts.orderBy(desc("z_score"), "vehicle_id", "component", "period_month")


def dashboard_display(
    spark: SparkSession, dataset: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the KPI cards, currency columns and level indicators as formatted display text."""
    headline = headline_kpis(spark, dataset, chosen).drop("vehicles")
    repairs = _selected_repair_measures(spark, dataset, chosen)
    costs = repair_panels.cost_kpis(repairs)
    centers = repair_panels.cost_by_service_center(repairs)
    severe_faults = recent_severe_faults(spark, dataset)
    alerts = alert_panels.alert_table(mart_anomaly_alerts(spark, dataset))
    alert_key = expr(
        "concat_ws('/', vehicle_id, component, coalesce(period_month, ''))"
    )
    panels = {
        "headline_kpis": (headline, lit("all"), headline.columns),
        "cost_kpis": (costs, lit("all"), costs.columns),
        "cost_by_service_center": (
            centers,
            col("service_center"),
            ["total_cost", "avg_cost"],
        ),
        "recent_severe_faults": (severe_faults, col("rank_no"), ["severity"]),
        "alert_table": (alerts, alert_key, ["alert_level"]),
    }
    return union_all(
        display_cells(name, *panel_args) for name, panel_args in panels.items()
    )


def fault_filter_totals(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a cube of exact fault metrics by component, severity and month."""
    return summaries.build_fault_cube(_faults(spark, dataset, DEFAULT_SELECTION))


def approx_vehicle_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the number of distinct vehicles with faults using only stored monthly sketches."""
    sketches = summaries.vehicle_sketches(_faults(spark, dataset, DEFAULT_SELECTION))
    warehouse = Sandbox(spark, dataset, empty=True).warehouse
    return summaries.vehicle_coverage(warehouse.replace("vehicle_sketches", sketches))


def approx_mttr_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the median and tail quantiles of repair hours per component and severity."""
    return summaries.repair_time_quantiles(stg_repair_logs(spark, dataset))


def _faults(spark: SparkSession, dataset: str, chosen: Selection) -> DataFrame:
    return fault_panels.fault_measures(slice_faults(spark, dataset, chosen))


def _selected_repair_measures(
    spark: SparkSession, dataset: str, chosen: Selection
) -> DataFrame:
    return repair_panels.repair_measures(slice_repairs(spark, dataset, chosen))
