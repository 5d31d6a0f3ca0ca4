"""Staging models: filter each raw table to valid rows and rename columns for downstream layers.

Nothing is trimmed, corrected or merged. Rows whose filter condition evaluates to null are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from upkeep.schemas import FAULTS, REPAIRS, SEVERITIES, TELEMETRY, VEHICLES, RawTable


def stage_vehicles(raw: DataFrame) -> DataFrame:
    """Stage the registry's vehicles that have a non-null id."""
    return _rename_columns(
        raw.filter("vehicle_id IS NOT NULL"), VEHICLES, model="vehicle_model"
    )


def stage_faults(raw: DataFrame) -> DataFrame:
    """Stage faults with non-null fault and vehicle ids and a valid severity."""
    has_ids = expr("fault_id IS NOT NULL AND vehicle_id IS NOT NULL")
    valid = raw.filter(has_ids & col("severity").isin(*SEVERITIES))
    return _rename_columns(
        valid, FAULTS, description="fault_description", resolved="is_resolved"
    )


def stage_repairs(raw: DataFrame) -> DataFrame:
    """Stage repairs with a non-null id, a positive duration and an end time after the start."""
    valid = raw.filter(
        "repair_id IS NOT NULL AND mttr_hours > 0 AND repair_end > repair_start"
    )
    return _rename_columns(valid, REPAIRS, warranty_claim="is_warranty_claim")


def stage_telemetry(raw: DataFrame) -> DataFrame:
    """Stage snapshots with a non-null id and a battery state of health between 0 and 100."""
    valid = raw.filter("telemetry_id IS NOT NULL AND battery_soh_pct BETWEEN 0 AND 100")
    return _rename_columns(
        valid, TELEMETRY, avg_regen_efficiency_pct="regen_efficiency_pct"
    )


def filter_dated_faults(faults: DataFrame) -> DataFrame:
    """Return the faults with a non-null component and event time."""
    return faults.filter("component IS NOT NULL AND occurred_at IS NOT NULL")


def _rename_columns(df: DataFrame, table: RawTable, **new_names: str) -> DataFrame:
    return df.selectExpr(
        *(f"{name} AS {new_names.get(name, name)}" for name in table.fields)
    )
