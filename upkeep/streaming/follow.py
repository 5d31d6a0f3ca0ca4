"""Run all streaming jobs over the raw tables in parallel."""

from functools import partial

from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY, VEHICLES
from upkeep.session import run_in_parallel
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming.alerts import follow_alerts
from upkeep.streaming.response import follow_repair_response
from upkeep.streaming.runner import read_table_stream
from upkeep.streaming.telemetry import follow_battery_status, follow_telemetry_monthly


def refresh_streaming_tables(warehouse: Warehouse, source_dir: str) -> None:
    """Update all streaming tables from the Parquet files in ``<source_dir>/<raw table>``."""
    faults, repairs, telemetry = (
        read_table_stream(warehouse.spark, f"{source_dir}/{table.name}", table)
        for table in (FAULTS, REPAIRS, TELEMETRY)
    )
    jobs = (
        partial(follow_telemetry_monthly, warehouse, telemetry),
        partial(follow_battery_status, warehouse, telemetry),
        partial(follow_alerts, warehouse, faults, warehouse.read(VEHICLES.name)),
        partial(follow_repair_response, warehouse, faults, repairs),
    )
    run_in_parallel(warehouse.spark, lambda job: job(), jobs)
