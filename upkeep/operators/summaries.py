"""Precomputed aggregates for any dashboard filter: exact cubes and mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from upkeep.operators.fault_panels import roll_up_faults

FILTER_KEYS = ("component", "severity", "period_month")

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_fault_cube(measures: DataFrame) -> DataFrame:
    """Build an exact cube of `fault_measures` over the filter dimensions, where null means all.

    A cube with a distinct count would shuffle every fault eight times. Instead, monthly totals are
    repartitioned by vehicle and expanded into grouping sets within each partition. That leaves one
    row per vehicle and cube cell, so a plain count gives the number of distinct vehicles.
    """
    per_vehicle = roll_up_faults(measures, "vehicle_id", *FILTER_KEYS).repartition(
        "vehicle_id"
    )
    for key in FILTER_KEYS:
        per_vehicle = per_vehicle.withColumn(key, explode(array(key, lit(None))))
    return (
        roll_up_faults(per_vehicle, "vehicle_id", *FILTER_KEYS)
        .groupBy(*FILTER_KEYS)
        .agg(
            F.sum("faults").alias("faults"),
            F.sum("critical_faults").alias("critical_faults"),
            F.sum("resolved_faults").alias("resolved_faults"),
            count("vehicle_id").alias("vehicles"),
        )
    )


def vehicle_sketches(measures: DataFrame) -> DataFrame:
    """Compute fault counts and HyperLogLog vehicle sketches by component, severity and month."""
    return measures.groupBy(*FILTER_KEYS).agg(
        F.sum("faults").alias("faults"),
        hll_sketch_agg("vehicle_id", _HLL_LG_CONFIG_K).alias("vehicle_sketch"),
    )


def vehicle_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct vehicles with faults by component and month, where null means all.

    Filter `vehicle_sketches` first to query any subset of severities, components or months.
    """
    return sketches.cube("component", "period_month").agg(
        F.sum("faults").alias("faults"),
        hll_sketch_estimate(hll_union_agg("vehicle_sketch")).alias("approx_vehicles"),
    )


def repair_time_quantiles(repairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p90 and p99 repair hours by component and severity.

    The relative rank error is at most ``1 / accuracy``.
    """
    return (
        repairs.groupBy("component", "severity")
        .agg(
            count("*").alias("total_repairs"),
            percentile_approx("mttr_hours", list(_QUANTILES.values()), accuracy).alias(
                "hours"
            ),
        )
        .withColumns(
            {name: get("hours", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("hours")
    )
