"""Rebuild the ETL marts, which aggregate the unfiltered raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from upkeep.functions.dates import timestamp_literal
from upkeep.functions.frames import union_all
from upkeep.operators.failure_rates import RATE_KEYS, etl_failure_rates
from upkeep.operators.repair_times import MTTR_KEYS, etl_mttr
from upkeep.operators.vehicle_health import HEALTH_KEYS, etl_vehicle_health
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY
from upkeep.session import run_in_parallel
from upkeep.sources.warehouse import Warehouse


def refresh_etl_marts(
    target: Warehouse, source: Warehouse | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Atomically rebuild the three ETL marts from the raw tables of ``source`` (or ``target``).

    Rows with a null key are routed to ``<mart>_refused`` instead of the mart. Returns each mart's
    row count, rejected row count and total events in accepted rows, read from the written tables.
    """
    raw = (source or target).tables()
    faults = raw[FAULTS.name]
    repairs = raw[REPAIRS.name]
    telemetry = raw[TELEMETRY.name]
    health_mart = etl_vehicle_health(telemetry, faults, repairs)
    marts = {
        "etl_mttr_by_component": (etl_mttr(repairs), MTTR_KEYS, "total_repairs"),
        "etl_failure_rates": (etl_failure_rates(faults), RATE_KEYS, "fault_count"),
        "etl_vehicle_health": (health_mart, HEALTH_KEYS, "total_fault_count"),
    }
    updated_at = timestamp_literal(run_time)

    def stage_mart(name: str) -> dict:
        df, keys, _ = marts[name]
        has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        partition = expr(f"if({has_key}, 'kept', 'refused')")
        parts = target.stage(
            name, df.withColumn("updated_at", updated_at), partition, rebalance=False
        )
        return {name: parts.only(["kept"]), f"{name}_refused": parts.only(["refused"])}

    staged_marts = run_in_parallel(target.spark, stage_mart, marts)
    target.publish(
        {name: parts for tables in staged_marts for name, parts in tables.items()}
    )

    published_tables = target.tables()
    return union_all(
        published_tables[name]
        .selectExpr("true AS is_kept", f"{event_count_col} AS events")
        .union(published_tables[f"{name}_refused"].selectExpr("false", "0L"))
        .selectExpr(
            f"'{name}' AS table_name",
            "count_if(is_kept) AS row_count",
            "count_if(NOT is_kept) AS rows_refused",
            "coalesce(sum(events), 0) AS event_total",
        )
        for name, (_, _, event_count_col) in marts.items()
    )
