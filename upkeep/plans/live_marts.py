"""ETL marts that are updated incrementally with each delivery instead of being rebuilt.

Each mart stores running totals alongside its rounded metrics, partitioned by month. The processed
raw table folders are checkpointed atomically with the totals, which prevents double counting. If a
full load or a status merge has rewritten processed rows, the mart is rebuilt from scratch.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from upkeep.functions.dates import utc_month
from upkeep.functions.measures import sum_money, repair_cost
from upkeep.operators.failure_rates import RATE_KEYS, status_counts, with_failure_rate
from upkeep.operators.vehicle_health import (
    ETL_HEALTH_COLUMNS,
    ETL_SENSORS,
    HEALTH_KEYS,
    raw_sensor_totals,
    with_sensor_means,
)
from upkeep.plans.layout import merge_totals
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY
from upkeep.sources.tables import LazyTables
from upkeep.sources.warehouse import Parts, Warehouse

LIVE_FAILURE_RATES = "live_failure_rates"
LIVE_VEHICLE_HEALTH = "live_vehicle_health"


def update_failure_rates(warehouse: Warehouse) -> DataFrame:
    """Update the failure-rate mart from the stored faults and return it."""

    def compute_deltas(_: LazyTables, new: LazyTables) -> DataFrame:
        return status_counts(new[FAULTS.name])

    _merge_pending_parts(
        warehouse,
        LIVE_FAILURE_RATES,
        [FAULTS.name],
        RATE_KEYS,
        compute_deltas,
        with_failure_rate,
    )
    return warehouse.read(LIVE_FAILURE_RATES).drop("open_count")


def update_vehicle_health(warehouse: Warehouse) -> DataFrame:
    """Update the vehicle-health mart from the stored events and return it.

    The table also stores fault totals for vehicle-months that have no telemetry yet. Those rows are
    excluded from the result until the month's first snapshot arrives.
    """

    def finalize(totals: DataFrame) -> DataFrame:
        filled = totals.fillna(
            0, ["telemetry_rows", "total_fault_count", "total_repair_cost"]
        )
        return with_sensor_means(filled, ETL_SENSORS)

    sources = [TELEMETRY.name, FAULTS.name, REPAIRS.name]
    _merge_pending_parts(
        warehouse,
        LIVE_VEHICLE_HEALTH,
        sources,
        HEALTH_KEYS,
        _compute_health_deltas,
        finalize,
    )
    with_telemetry = warehouse.read(LIVE_VEHICLE_HEALTH).filter("telemetry_rows > 0")
    return with_telemetry.selectExpr(*ETL_HEALTH_COLUMNS)


def _compute_health_deltas(counted: LazyTables, new: LazyTables) -> DataFrame:
    """Compute deltas from new rows. A repair's cost counts once it and its fault are stored."""
    old_faults, new_faults = (
        tables[FAULTS.name].select(
            "fault_id", "vehicle_id", utc_month("occurred_at").alias("period_month")
        )
        for tables in (counted, new)
    )
    old_repairs, new_repairs = (
        tables[REPAIRS.name].select("fault_id", repair_cost().alias("cost"))
        for tables in (counted, new)
    )
    # Each join has a delivery on one side, so a small one is broadcast without shuffling history.
    costs = new_faults.join(old_repairs, "fault_id").unionByName(
        old_faults.unionByName(new_faults).join(new_repairs, "fault_id")
    )
    fault_totals = (
        costs.unionByName(
            new_faults.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy(*HEALTH_KEYS)
        .agg(
            count("is_new").alias("total_fault_count"),
            sum_money("cost").alias("total_repair_cost"),
        )
    )
    sensor_totals = raw_sensor_totals(new[TELEMETRY.name])
    return sensor_totals.unionByName(fault_totals, allowMissingColumns=True)


def _merge_pending_parts(
    warehouse: Warehouse,
    mart: str,
    sources: Sequence[str],
    keys: Sequence[str],
    compute_deltas: Callable[[LazyTables, LazyTables], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge unprocessed source partitions one delivery at a time, or all at once on a full build.

    ``compute_deltas`` takes the processed rows and the new rows, and returns the deltas to merge.
    """
    raw_parts = {source: warehouse.parts(source) for source in sources}
    part_by_folder = {
        folder: name
        for parts in raw_parts.values()
        for name, folder in parts.folders.items()
    }
    existing = warehouse.find(mart)
    counted = set(existing.progress["counted"]) if existing else set()
    retired_count = sum(len(parts.retired) for parts in raw_parts.values())
    if (
        existing
        and counted <= part_by_folder.keys()
        and existing.progress["retired"] == retired_count
    ):
        pending = part_by_folder.keys() - counted
        names = sorted({part_by_folder[folder] for folder in pending})
        batches = [
            {folder for folder in pending if part_by_folder[folder] == name}
            for name in names
        ]
    else:
        existing = None
        counted = set()
        batches = [set(part_by_folder)]

    for batch in batches:
        deltas = compute_deltas(
            _read_raw_folders(warehouse, raw_parts, counted),
            _read_raw_folders(warehouse, raw_parts, batch),
        )
        counted = counted | batch
        existing = merge_totals(
            warehouse, mart, existing, deltas.dropna(subset=keys), keys, finalize
        )
        warehouse.publish(
            {
                mart: existing.noting(
                    {"counted": sorted(counted), "retired": retired_count}
                )
            }
        )


def _read_raw_folders(
    warehouse: Warehouse, raw_parts: Mapping[str, Parts], folders: set[str]
) -> LazyTables:
    """Lazily read each raw table, restricted to the given folders."""

    def read_table(source: str) -> DataFrame:
        names = [
            name
            for name, folder in raw_parts[source].folders.items()
            if folder in folders
        ]
        return warehouse.read(raw_parts[source].only(names))

    return LazyTables(read_table)
