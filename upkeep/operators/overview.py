"""The main dashboard panels for a filter selection, combined so a page can fetch them at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from upkeep.functions.frames import union_all
from upkeep.operators import fault_panels, repair_panels
from upkeep.operators.selection import Selection, select_faults, select_repairs
from upkeep.session import run_in_parallel
from upkeep.sources.scratch import materialize


def overview(
    raw_faults: DataFrame, raw_repairs: DataFrame, selection: Selection
) -> DataFrame:
    """Return seven panels in long format, with columns ``panel``, ``label`` and ``amount``.

    Six of them are derived from two small rollups, which are materialized eagerly.
    """
    faults = fault_panels.fault_measures(select_faults(raw_faults, selection))
    repairs = repair_panels.repair_measures(
        select_repairs(raw_repairs, raw_faults, selection)
    )
    rollups = (
        fault_panels.roll_up_faults(faults, "component", "severity", "period_month"),
        repair_panels.roll_up_repairs(repairs, "component", "root_cause"),
    )
    fault_rollup, repair_rollup = run_in_parallel(
        raw_faults.sparkSession, materialize, rollups
    )
    trend = fault_panels.monthly_fault_trend(fault_rollup)
    panels = {
        "severity": fault_panels.faults_per(fault_rollup, "severity"),
        "component": fault_panels.faults_per(fault_rollup, "component"),
        "month": trend.select(date_format("month_end", "yyyy-MM"), "faults"),
        "top_vehicles": fault_panels.top_vehicles(faults).drop("rank_no"),
        "mttr": repair_panels.mttr_by_component(repair_rollup),
        "cost": repair_panels.cost_by_component(repair_rollup),
        "root_cause": repair_panels.cost_by_root_cause(repair_rollup),
    }
    return union_all(
        df.toDF("label", "amount").selectExpr(
            f"'{name}' AS panel", "label", "CAST(amount AS double) AS amount"
        )
        for name, df in panels.items()
    )
