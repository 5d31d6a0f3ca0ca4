"""Materialize every dashboard panel so that pages only need to read small tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from upkeep.operators import alert_panels, fault_panels, repair_panels
from upkeep.operators.battery import soh_trend
from upkeep.operators.forecast import component_forecast, risk_summary
from upkeep.operators.relational import row_counts
from upkeep.operators.selection import (
    Selection,
    filter_domain,
    select_faults,
    select_repairs,
)
from upkeep.operators.vehicle_health import telemetry_monthly
from upkeep.plans.layers import with_models
from upkeep.schemas import FAULTS, REPAIRS
from upkeep.session import run_in_parallel
from upkeep.sources.scratch import Materializer, scratch_space
from upkeep.sources.tables import LazyTables
from upkeep.sources.warehouse import Warehouse


def panel_table(panel: str) -> str:
    """Return the name of the table that stores a panel."""
    return f"panel_{panel}"


def refresh_dashboard(
    warehouse: Warehouse, selection: Selection = Selection()
) -> DataFrame:
    """Compute all panels from a single snapshot of the raw tables and replace them atomically.

    Returns each ``panel`` with its stored row count.
    """
    with scratch_space(warehouse.spark) as materialize:
        panels = _panel_builders(
            with_models(warehouse.tables()), selection, materialize
        )
        staged_parts = run_in_parallel(
            warehouse.spark,
            lambda name: warehouse.stage(panel_table(name), panels[name]()),
            panels,
        )
    warehouse.publish(dict(zip(map(panel_table, panels), staged_parts, strict=True)))
    return row_counts(
        dict(zip(panels, map(warehouse.read, staged_parts), strict=True)), "panel"
    )


def _panel_builders(
    models: LazyTables, selection: Selection, materialize: Materializer
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per panel, materializing the five summaries that sixteen panels share."""
    raw_faults = models[FAULTS.name]
    repairs = select_repairs(models[REPAIRS.name], raw_faults, selection)
    faults = fault_panels.fault_measures(select_faults(raw_faults, selection))
    cost_keys = ("component", "root_cause", "service_center", "period_month")
    summaries = [
        fault_panels.roll_up_faults(faults, "component", "severity", "period_month"),
        fault_panels.roll_up_faults(faults, "vehicle_id"),
        repair_panels.roll_up_repairs(
            repair_panels.repair_measures(repairs), *cost_keys
        ),
        models["mart_anomaly_alerts"],
        component_forecast(raw_faults),
    ]
    fault_rollup, vehicle_rollup, costs, alerts, forecast = run_in_parallel(
        raw_faults.sparkSession, materialize, summaries
    )
    return {
        "filter_domain": partial(filter_domain, raw_faults),
        "headline_kpis": partial(fault_panels.headline_kpis, vehicle_rollup, costs),
        "monthly_fault_trend": partial(fault_panels.monthly_fault_trend, fault_rollup),
        "severity_breakdown": partial(
            fault_panels.faults_per, fault_rollup, "severity"
        ),
        "faults_by_component": partial(
            fault_panels.faults_per, fault_rollup, "component"
        ),
        "mttr_by_component": partial(repair_panels.mttr_by_component, costs),
        "top_vehicles": partial(fault_panels.top_vehicles, vehicle_rollup),
        "recent_severe_faults": partial(fault_panels.recent_severe_faults, raw_faults),
        "battery_soh_trend": partial(
            soh_trend, telemetry_monthly(models["stg_telemetry"])
        ),
        "failure_forecast": lambda: forecast,
        "risk_summary": partial(risk_summary, forecast),
        "alert_summary": partial(alert_panels.alert_summary, alerts),
        "top_anomalies": partial(alert_panels.top_anomalies, alerts),
        "alert_table": partial(alert_panels.alert_table, alerts),
        "repair_costs": partial(repair_panels.repair_costs, repairs),
        "cost_kpis": partial(repair_panels.cost_kpis, costs),
        "cost_by_component": partial(repair_panels.cost_by_component, costs),
        "cost_by_root_cause": partial(repair_panels.cost_by_root_cause, costs),
        "monthly_repair_spend": partial(repair_panels.monthly_repair_spend, costs),
        "parts_labor_split": partial(repair_panels.parts_labor_split, costs),
        "cost_by_service_center": partial(repair_panels.cost_by_service_center, costs),
    }
