"""Slowly changing dimension (SCD Type 2) history of the vehicle registry.

The incremental load is insert-only, so the raw table keeps each vehicle as first registered. The
history also tracks later deliveries, and shows which fleet a vehicle belonged to on any date.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from upkeep.operators.admission import tiebreak_order
from upkeep.operators.relational import first_per_key
from upkeep.schemas import VEHICLES
from upkeep.sources.arrivals import new_files
from upkeep.sources.landing import list_deliveries
from upkeep.sources.warehouse import Parts, Warehouse

VEHICLE_HISTORY = "vehicle_history"

# A change in any of these creates a new version. The odometer is excluded as it changes constantly.
_TRACKED_COLUMNS = (
    "vin",
    "model",
    "manufactured_date",
    "battery_capacity_kwh",
    "fleet_id",
)
_CURRENT = "current"


def update_vehicle_history(warehouse: Warehouse, landing: str) -> DataFrame:
    """Merge new registry deliveries into the history table one at a time, and return the table.

    The history is seeded from the stored vehicles, whose initial versions have a null
    ``valid_from``. Each merge is published atomically and rewrites only the current versions.
    """
    if warehouse.find(VEHICLE_HISTORY) is None:
        initial_versions = warehouse.read(VEHICLES.name).selectExpr(
            "vehicle_id",
            "1 version_no",
            *_TRACKED_COLUMNS,
            "date(NULL) valid_from",
            "date(NULL) valid_to",
        )
        warehouse.publish_parts(_stage_history(warehouse, initial_versions))

    deliveries = list_deliveries(warehouse.spark, landing, VEHICLES)
    with new_files(warehouse, "history", VEHICLES, deliveries) as arrivals:
        for name in arrivals.names:
            current = warehouse.read(warehouse.parts(VEHICLE_HISTORY).only([_CURRENT]))
            merged = _stage_history(
                warehouse, next_versions(current, arrivals.records([name]))
            )
            warehouse.publish_parts({**merged, **arrivals.registration(name)})
    return warehouse.read(VEHICLE_HISTORY)


def next_versions(current: DataFrame, records: DataFrame) -> DataFrame:
    """Apply one delivery to the current versions, closing changed ones and adding new versions.

    Readable records with an id and a VIN are deduplicated per vehicle in tiebreak order. Records
    older than the current version are ignored, so replaying a delivery adds no versions.
    """
    valid_records = records.filter(
        "is_readable AND vehicle_id IS NOT NULL AND vin IS NOT NULL"
    )
    candidates = first_per_key(valid_records, "vehicle_id", tiebreak_order(VEHICLES))
    combined = current.drop("valid_to", "is_current").unionByName(
        candidates.selectExpr(
            "vehicle_id", *_TRACKED_COLUMNS, "delivered_on AS valid_from"
        ),
        allowMissingColumns=True,
    )
    version_window = Window.partitionBy("vehicle_id").orderBy(
        asc_nulls_last("version_no")
    )
    values = struct(*_TRACKED_COLUMNS)
    prev_valid_from = lag("valid_from").over(version_window)
    has_changed = ~values.eqNullSafe(lag(values).over(version_window))
    version_no = coalesce(
        "version_no", lag("version_no", default=0).over(version_window) + 1
    )
    return (
        combined.withColumn(
            "is_version",
            has_changed
            & (prev_valid_from.isNull() | (prev_valid_from <= col("valid_from"))),
        )
        .filter("is_version")
        .select(
            "vehicle_id",
            version_no.alias("version_no"),
            *_TRACKED_COLUMNS,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def _stage_history(warehouse: Warehouse, versions: DataFrame) -> dict[str, Parts]:
    history = versions.withColumn("is_current", isnull("valid_to"))
    partition = when(col("is_current"), _CURRENT).otherwise(f"closed/{uuid4().hex}")
    return {
        VEHICLE_HISTORY: warehouse.stage(
            VEHICLE_HISTORY, history, partition, rebalance=False
        )
    }
