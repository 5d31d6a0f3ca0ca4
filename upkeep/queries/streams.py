"""Streaming jobs, run against a replay of a dataset in a sandbox.

A stream stops after each delivery or batch of rows, and resumes from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from upkeep.functions.frames import union_all
from upkeep.plans.incremental import TableLoader, load_state
from upkeep.queries.sandbox import Sandbox
from upkeep.schemas import FAULTS, RAW_TABLES, REPAIRS, TELEMETRY, VEHICLES, RawTable
from upkeep.session import run_in_parallel
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming import alerts, response, telemetry
from upkeep.streaming.ingest import ingest_feed


def incremental_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Ingest deliveries as they land and return the load state of each raw table."""
    sandbox = Sandbox(spark, dataset).resume_marks()
    tables_before = sandbox.warehouse.tables()

    def ingest_table(table: RawTable) -> DataFrame:
        for _ in sandbox.land_day_by_day(table):
            ingest_feed(TableLoader(sandbox.warehouse, table), sandbox.landing)
        return load_state(sandbox.warehouse, table, tables_before)

    return union_all(run_in_parallel(spark, ingest_table, RAW_TABLES))


def stream_telemetry_monthly(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all telemetry and return each vehicle's monthly sensor summary."""
    sandbox = Sandbox(spark, dataset, empty=True)
    for (telemetry_stream,) in sandbox.replay(TELEMETRY):
        telemetry.follow_telemetry_monthly(sandbox.warehouse, telemetry_stream)
    return telemetry.read_telemetry_monthly(sandbox.warehouse)


def stream_battery_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all telemetry and return each vehicle's final battery status."""
    sandbox = _stateful_sandbox(spark, dataset)
    for (telemetry_stream,) in sandbox.replay(TELEMETRY):
        telemetry.follow_battery_status(sandbox.warehouse, telemetry_stream)
    return Warehouse(spark, sandbox.warehouse.root).read(telemetry.BATTERY_STATUS_TABLE)


def stream_anomaly_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all faults and return the fault-spike alerts that remain active."""
    sandbox = Sandbox(spark, dataset)
    vehicles_df = sandbox.warehouse.read(VEHICLES.name)
    for (fault_stream,) in sandbox.replay(FAULTS):
        alerts.follow_alerts(sandbox.warehouse, fault_stream, vehicles_df)
    active_alerts_df = sandbox.warehouse.read(alerts.ALERTS_TABLE)
    return active_alerts_df.drop(
        "avg_faults", "stddev_faults", "deviation_from_mean", "is_anomaly"
    )


def stream_repair_response(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream all faults and repairs and return the time from each severe fault to repair start."""
    sandbox = _stateful_sandbox(spark, dataset)
    for fault_stream, repair_stream in sandbox.replay(FAULTS, REPAIRS):
        response.follow_repair_response(sandbox.warehouse, fault_stream, repair_stream)
    return response.read_repair_response(Warehouse(spark, sandbox.warehouse.root))


def _stateful_sandbox(spark: SparkSession, dataset: str) -> Sandbox:
    """Create a sandbox in a separate session with at most one shuffle partition per core.

    Every micro-batch checkpoints each partition's state, and Spark cannot coalesce the empty ones.
    """
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set(config_key, min(int(spark.conf.get(config_key)), num_cores))
    return Sandbox(session, dataset, empty=True)
