"""Queries that load a dataset's archived deliveries into its raw tables in a sandbox."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from upkeep.plans import corrections, live_marts
from upkeep.plans.full_load import load_in_full
from upkeep.plans.history import update_vehicle_history
from upkeep.plans.incremental import (
    DEAD_LETTERS_STORED,
    ROWS_STORED,
    TableLoader,
    load_incrementally,
    load_report,
    load_state,
    record_outcomes,
)
from upkeep.plans.replay import replay_corrections
from upkeep.queries.sandbox import Sandbox
from upkeep.schemas import (
    DEAD_LETTERS,
    FAULTS,
    RAW_TABLES,
    REPAIRS,
    TELEMETRY,
    VEHICLES,
    WATERMARKS,
    RawTable,
)
from upkeep.sources.landing import list_deliveries
from upkeep.sources.warehouse import Warehouse


class _SimulatedCrash(Exception):
    """Raised to interrupt a load and exercise crash recovery."""


def full_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Overwrite the raw tables with all deliveries and return the load report."""
    sandbox = Sandbox(spark, dataset).land(*RAW_TABLES)
    return load_in_full(sandbox.warehouse, sandbox.landing)


def incremental_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally load all deliveries into the raw tables and return the load report."""
    return load_report(_load_sandbox(spark, dataset, *RAW_TABLES).warehouse)


def load_outcomes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the incremental load's outcome for each delivered record."""
    return record_outcomes(_load_sandbox(spark, dataset, *RAW_TABLES).warehouse)


def dead_letters(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the records rejected by the incremental load, with their raw payload and reason."""
    dead_letters_df = _load_sandbox(spark, dataset, *RAW_TABLES).warehouse.read(
        DEAD_LETTERS
    )
    return dead_letters_df.drop("letter_id", "event_time")


def dead_letter_replay(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay supplier corrections and return each dead letter with its open or closed status."""
    sandbox = _load_sandbox(spark, dataset, *RAW_TABLES).land_corrections(*RAW_TABLES)
    return replay_corrections(sandbox.warehouse, sandbox.corrections)


def watermark_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each table's high-water mark after the incremental load."""
    return _load_sandbox(spark, dataset, *RAW_TABLES).warehouse.read(WATERMARKS)


def incremental_vehicles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the vehicle registry after the incremental load."""
    return _load_sandbox(spark, dataset, VEHICLES).warehouse.read(VEHICLES.name)


def vehicle_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every version of each vehicle record with its validity dates (SCD Type 2)."""
    sandbox = Sandbox(spark, dataset).land(VEHICLES)
    return update_vehicle_history(sandbox.warehouse, sandbox.landing)


def incremental_faults(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw faults table after the incremental load."""
    return _load_sandbox(spark, dataset, FAULTS).warehouse.read(FAULTS.name)


def incremental_repairs(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw repairs table after the incremental load."""
    return _load_sandbox(spark, dataset, REPAIRS).warehouse.read(REPAIRS.name)


def incremental_telemetry(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw telemetry table after the incremental load."""
    return _load_sandbox(spark, dataset, TELEMETRY).warehouse.read(TELEMETRY.name)


def incremental_restart(spark: SparkSession, dataset: str) -> DataFrame:
    """Crash the fault load at both failure points, then run it to completion to test recovery.

    Each attempt reopens the warehouse. Finally, the last delivery is reloaded to check idempotency.
    """
    sandbox = Sandbox(spark, dataset).resume_marks().land(FAULTS)
    tables_before = sandbox.warehouse.tables()

    def create_loader(crash_at: str | None = None) -> TableLoader:
        def inject_crash(_table: RawTable, _delivery: str, step: str) -> None:
            if step == crash_at:
                raise _SimulatedCrash(step)

        return TableLoader(
            Warehouse(spark, sandbox.warehouse.root), FAULTS, on_step=inject_crash
        )

    for step in (DEAD_LETTERS_STORED, ROWS_STORED):
        with suppress(_SimulatedCrash):
            create_loader(crash_at=step).load_landed(sandbox.landing)
    create_loader().load_landed(sandbox.landing)
    create_loader().load(list_deliveries(spark, sandbox.landing, FAULTS)[-1:])

    id_count_df = sandbox.warehouse.read(FAULTS.name).select(count_distinct(FAULTS.key))
    return load_state(sandbox.warehouse, FAULTS, tables_before).select(
        "row_count",
        id_count_df.scalar().alias("distinct_ids"),
        "rows_added",
        "dead_letters",
        "last_loaded_at",
    )


def late_telemetry_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill and return the late-arriving snapshots that the incremental load skipped."""
    sandbox = _load_sandbox(spark, dataset, TELEMETRY)
    return corrections.backfill(sandbox.warehouse, sandbox.landing, TELEMETRY)


def fault_status_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the raw faults table after upserting new faults and status changes."""
    sandbox = Sandbox(spark, dataset).land(FAULTS)
    return corrections.merge_fault_status(sandbox.warehouse, sandbox.landing)


def failure_rates_merge(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the failure-rate mart, then load the deliveries and merge them into it."""
    return _load_and_merge_mart(spark, dataset, live_marts.update_failure_rates, FAULTS)


def vehicle_health_merge(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the vehicle-health mart, then load the deliveries and merge them into it."""
    return _load_and_merge_mart(
        spark, dataset, live_marts.update_vehicle_health, TELEMETRY, FAULTS, REPAIRS
    )


def _load_sandbox(spark: SparkSession, dataset: str, *tables: RawTable) -> Sandbox:
    sandbox = Sandbox(spark, dataset).resume_marks().land(*tables)
    load_incrementally(sandbox.warehouse, sandbox.landing, tables=tables)
    return sandbox


def _load_and_merge_mart(
    spark: SparkSession,
    dataset: str,
    update: Callable[[Warehouse], DataFrame],
    *tables: RawTable
) -> DataFrame:
    sandbox = Sandbox(spark, dataset).resume_marks().land(*tables)
    update(sandbox.warehouse)
    load_incrementally(sandbox.warehouse, sandbox.landing, tables=tables)
    return update(sandbox.warehouse)
