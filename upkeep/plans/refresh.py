"""End-to-end jobs run by a scheduler.

Each stage reads the stored output of earlier stages, and an error stops the downstream stages. Jobs
are idempotent: rerunning one from the start creates no duplicates.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from upkeep.functions.frames import union_all
from upkeep.operators.relational import row_counts
from upkeep.operators.suites import SUITES
from upkeep.plans.checks import check_raw_tables, run_suites
from upkeep.plans.etl_marts import refresh_etl_marts
from upkeep.plans.forecasts import FORECAST, refresh_forecast
from upkeep.plans.full_load import load_in_full
from upkeep.plans.incremental import load_incrementally
from upkeep.plans.layers import MARTS, build_layers
from upkeep.schemas import RAW_TABLES
from upkeep.session import run_in_parallel
from upkeep.sources.warehouse import Warehouse


def daily_refresh(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load new deliveries, check the raw tables and rebuild the ETL marts.

    Failed checks stop the run only if ``strict`` is set. Returns each table's row count, plus the
    failed checks and violations for the raw tables.
    """
    load_incrementally(warehouse, landing, run_time)
    check_results = check_raw_tables(warehouse, strict).drop("all_passed")
    marts = refresh_etl_marts(warehouse, run_time=run_time).select(
        "table_name", "row_count"
    )
    return check_results.unionByName(marts, allowMissingColumns=True)


def full_rebuild(
    warehouse: Warehouse, landing: str, run_time: datetime | None = None
) -> DataFrame:
    """Rebuild the warehouse: full load, both mart families, the forecast and all quality suites.

    Returns each table's row count, plus the number of failed rules for the quality reports.
    """
    load_in_full(warehouse, landing, run_time)
    build_steps = (
        partial(refresh_etl_marts, run_time=run_time),
        build_layers,
        partial(refresh_forecast, run_time=run_time),
    )
    etl_marts, *_ = run_in_parallel(
        warehouse.spark, lambda build: build(warehouse), build_steps
    )
    run_suites(warehouse)

    tables = warehouse.tables()
    names = (*(table.name for table in RAW_TABLES), *MARTS, FORECAST)
    table_counts = row_counts({name: tables[name] for name in names})
    reports = union_all(
        tables[suite].selectExpr(
            f"'{suite}' AS table_name",
            "count(*) AS row_count",
            "count_if(NOT passed) AS failed_rules",
        )
        for suite in SUITES
    )
    return table_counts.unionByName(
        etl_marts.select(*table_counts.columns)
    ).unionByName(reports, allowMissingColumns=True)
