"""Layered models: staging views, intermediate views and the marts materialized on top."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from upkeep.functions.frames import union_all
from upkeep.operators import staging
from upkeep.operators.enrichment import enrich_faults, enrich_repairs
from upkeep.operators.failure_rates import failure_rates_mart, monthly_fault_counts
from upkeep.operators.relational import count_left_join_rows
from upkeep.operators.repair_times import mttr_mart
from upkeep.operators.spikes import spike_alerts
from upkeep.operators.vehicle_health import vehicle_health_mart
from upkeep.session import run_in_parallel
from upkeep.sources.tables import LazyTables
from upkeep.sources.warehouse import Parts, Warehouse


def _alerts_from_faults(faults: DataFrame, vehicles: DataFrame) -> DataFrame:
    return spike_alerts(monthly_fault_counts(faults), vehicles)


# Each model maps to its build function, followed by its input table names.
STAGING = {
    "stg_vehicles": (staging.stage_vehicles, "raw_vehicles"),
    "stg_fault_codes": (staging.stage_faults, "raw_fault_codes"),
    "stg_repair_logs": (staging.stage_repairs, "raw_repair_logs"),
    "stg_telemetry": (staging.stage_telemetry, "raw_telemetry"),
}
INTERMEDIATE = {
    "int_vehicle_faults": (enrich_faults, "stg_fault_codes", "stg_vehicles"),
    "int_repair_enriched": (
        enrich_repairs,
        "stg_repair_logs",
        "stg_fault_codes",
        "stg_vehicles",
    ),
}
MARTS = {
    "mart_mttr": (mttr_mart, "stg_repair_logs"),
    "mart_failure_rates": (failure_rates_mart, "stg_fault_codes", "stg_vehicles"),
    "mart_vehicle_health": (
        vehicle_health_mart,
        "stg_telemetry",
        "stg_fault_codes",
        "stg_repair_logs",
    ),
    "mart_anomaly_alerts": (_alerts_from_faults, "stg_fault_codes", "stg_vehicles"),
}
LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}
MODELS = {**STAGING, **INTERMEDIATE, **MARTS}


def with_models(
    tables: Mapping[str, DataFrame], stored: Collection[str] = ()
) -> LazyTables:
    """Return the given tables plus all models. Models not in ``stored`` are computed lazily."""

    def resolve_table(name: str) -> DataFrame:
        if name in stored or name not in MODELS:
            return tables[name]
        build, *inputs = MODELS[name]
        return build(*(models[source] for source in inputs))

    models = LazyTables(resolve_table)
    return models


def warehouse_models(warehouse: Warehouse) -> LazyTables:
    """Return a warehouse's tables and models, using materialized marts where they exist."""
    return with_models(warehouse.tables(), stored=warehouse.names())


def store_marts(warehouse: Warehouse) -> None:
    """Replace all four marts atomically. Alerts are scored from the staged failure rates."""
    models = with_models(warehouse.tables())
    rates = "mart_failure_rates"
    alerts = "mart_anomaly_alerts"

    def stage_mart(name: str) -> dict[str, Parts]:
        parts = warehouse.stage(name, models[name])
        if name != rates:
            return {name: parts}
        return {
            name: parts,
            alerts: warehouse.stage(alerts, spike_alerts(warehouse.read(parts))),
        }

    staged = run_in_parallel(
        warehouse.spark, stage_mart, [name for name in MARTS if name != alerts]
    )
    warehouse.publish(
        {name: parts for tables in staged for name, parts in tables.items()}
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of every model and stored table as a temporary view."""
    models = warehouse_models(warehouse)
    for name in {*MODELS, *warehouse.names()}:
        models[name].createOrReplaceTempView(name)


def build_layers(warehouse: Warehouse) -> DataFrame:
    """Store marts and register views; return each model's layer, materialization and row count."""
    store_marts(warehouse)
    register_views(warehouse)
    read_view = warehouse.spark.table

    def count_rows(name: str) -> DataFrame:
        if name not in INTERMEDIATE:
            return read_view(name).selectExpr("count(*) AS row_count")
        # Intermediate models left-join their first input to each lookup on its first column.
        base_df, *lookups = map(read_view, INTERMEDIATE[name][1:])
        return count_left_join_rows(
            base_df, {lookup.columns[0]: lookup for lookup in lookups}
        )

    return union_all(
        count_rows(name).selectExpr(
            f"'{name}' AS model_name",
            f"'{layer}' AS layer",
            f"'{'table' if name in MARTS else 'view'}' AS stored_as",
            "row_count",
        )
        for layer, models in LAYERS.items()
        for name in models
    )
