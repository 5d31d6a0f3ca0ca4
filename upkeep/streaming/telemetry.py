"""Tables updated incrementally from a stream of raw telemetry. Late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame

from upkeep.functions.dates import utc_month
from upkeep.operators.battery import battery_status
from upkeep.operators.staging import stage_telemetry
from upkeep.operators.vehicle_health import (
    HEALTH_KEYS,
    STAGED_SENSORS,
    TELEMETRY_MONTHLY_COLUMNS,
    staged_sensor_totals,
    with_sensor_means,
)
from upkeep.plans.layout import merge_totals, upsert_by_key
from upkeep.sources.warehouse import Parts, Warehouse
from upkeep.streaming.runner import run_exactly_once

TELEMETRY_MONTHLY_TABLE = "live_telemetry_monthly"
BATTERY_STATUS_TABLE = "live_battery_status"

_MIN_MAX_AGGREGATIONS = {
    "min_battery_soh_pct": "min",
    "max_charge_cycles": "max",
    "has_pending_ota": "bool_or",
}


def follow_telemetry_monthly(warehouse: Warehouse, raw_telemetry: DataFrame) -> None:
    """Merge new snapshots into each vehicle's monthly sensor summary.

    Without a watermark, streaming state could never evict a month. The sums and counts are stored
    in the table instead, where old months need no processing until a late snapshot updates them.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> dict[str, Parts]:
        merged_parts = merge_totals(
            warehouse,
            TELEMETRY_MONTHLY_TABLE,
            warehouse.find(TELEMETRY_MONTHLY_TABLE),
            staged_sensor_totals(batch_df),
            HEALTH_KEYS,
            partial(with_sensor_means, sensors=STAGED_SENSORS),
            _MIN_MAX_AGGREGATIONS,
        )
        return {TELEMETRY_MONTHLY_TABLE: merged_parts}

    required_columns = (
        "vehicle_id",
        "recorded_at",
        *STAGED_SENSORS,
        "charge_cycles",
        "ota_update_pending",
    )
    run_exactly_once(
        warehouse,
        TELEMETRY_MONTHLY_TABLE,
        stage_telemetry(raw_telemetry).selectExpr(*required_columns),
        merge_batch,
    )


def read_telemetry_monthly(warehouse: Warehouse) -> DataFrame:
    """Read the monthly telemetry summary without its running totals."""
    return warehouse.read(TELEMETRY_MONTHLY_TABLE).selectExpr(
        *TELEMETRY_MONTHLY_COLUMNS
    )


def follow_battery_status(warehouse: Warehouse, raw_telemetry: DataFrame) -> None:
    """Upsert the `battery_status` of the vehicles that sent new snapshots.

    This streaming aggregation keeps one small state row per vehicle. The table is partitioned by
    the month of the latest reading, so vehicles that have left service are not rewritten.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> dict[str, Parts]:
        month = utc_month("last_recorded_at")
        status_parts = upsert_by_key(
            warehouse, BATTERY_STATUS_TABLE, batch_df, ["vehicle_id"], month
        )
        return {BATTERY_STATUS_TABLE: status_parts}

    status_updates = battery_status(stage_telemetry(raw_telemetry))
    run_exactly_once(
        warehouse,
        BATTERY_STATUS_TABLE,
        status_updates,
        upsert_batch,
        output_mode="update",
    )
