"""Scheduled jobs, run against a dataset in a sandbox. Each query returns its job's report."""

from pyspark.sql import DataFrame, SparkSession

from upkeep.plans import refresh
from upkeep.plans.dashboard import refresh_dashboard
from upkeep.plans.etl_marts import refresh_etl_marts
from upkeep.plans.layers import build_layers
from upkeep.queries.sandbox import Sandbox
from upkeep.schemas import RAW_TABLES


def daily_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the deliveries, validate the raw tables and rebuild the ETL marts."""
    sandbox = Sandbox(spark, dataset).resume_marks().land(*RAW_TABLES)
    return refresh.daily_refresh(sandbox.warehouse, sandbox.landing)


def full_rebuild(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the warehouse from scratch using only the deliveries."""
    sandbox = Sandbox(spark, dataset, empty=True).land(*RAW_TABLES)
    return refresh.full_rebuild(sandbox.warehouse, sandbox.landing)


def etl_marts_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the three ETL marts."""
    return refresh_etl_marts(Sandbox(spark, dataset).warehouse)


def layered_build(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the layered marts and register all ten models as temporary views."""
    return build_layers(Sandbox(spark, dataset).warehouse)


def dashboard_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize all panels and report those whose row count depends only on the data.

    Excludes ``risk_summary``, whose row count depends on which tiers the fitted model assigns.
    """
    return refresh_dashboard(Sandbox(spark, dataset).warehouse).filter(
        "panel != 'risk_summary'"
    )
