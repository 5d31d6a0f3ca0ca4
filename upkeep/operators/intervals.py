"""Time between faults per component, and a Weibull distribution fitted to it.

A shape below 1 indicates clustered faults; a shape above 1 indicates wear-out.

The likelihood needs sums of ``t ** shape`` for many candidate shapes. Rather than rescanning the
intervals for each one, Spark aggregates them into a histogram once. With
``depth = ln(longest / t)`` the terms become ``exp(-shape * depth)``. Depths within 0.4% of each
other share a bin, which is approximated by two points with the same mean and variance. Every sum
is accurate to about nine digits for any shape, and a component has at most 12,000 bins, because
depths lie between 1e-18 and 41.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    stddev_pop,
    unix_micros,
)

from upkeep.functions.dates import DAY_MICROS, DAY_SECONDS, time_bucket
from upkeep.operators.relational import join_lookup
from upkeep.operators.staging import filter_dated_faults
from upkeep.sources.scratch import Materializer, materialize, scratch_space

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINS_PER_E_FOLD = 256
_SHAPE_LIMITS = (1e-6, 1e24)
_BISECTIONS = 64


def fault_intervals(faults: DataFrame) -> DataFrame:
    """Compute the ``micros`` between consecutive staged faults per vehicle and component.

    The last interval is right-censored at the latest fault in the dataset, with ``is_complete``
    set to false. Simultaneous faults are deduplicated. To avoid skew from high-volume vehicles,
    the window is first partitioned by day; only each day's first and last faults are then
    compared across days.
    """
    keys = ["vehicle_id", "component"]
    dated_faults = filter_dated_faults(faults).withColumn(
        "at", unix_micros("occurred_at")
    )
    daily_window = Window.partitionBy(*keys, "day").orderBy("at")
    day_if_interior = expr("if(prior IS NOT NULL AND next IS NOT NULL, day, NULL)")
    cross_day_window = Window.partitionBy(*keys, day_if_interior).orderBy("at")
    interval_end = coalesce("next", dated_faults.select(F.max("at")).scalar())
    return (
        dated_faults.select(
            *keys, "at", time_bucket("occurred_at", DAY_SECONDS).alias("day")
        )
        .distinct()
        .withColumns(
            {
                "prior": lag("at").over(daily_window),
                "next": lead("at").over(daily_window),
            }
        )
        .withColumn("next", coalesce("next", lead("at").over(cross_day_window)))
        .select(
            "component",
            (interval_end - col("at")).alias("micros"),
            isnotnull("next").alias("is_complete"),
        )
        .where("micros > 0")
    )


def fit_weibull(intervals: DataFrame, min_intervals: int = 30) -> DataFrame:
    """Fit the maximum-likelihood shape and scale per component, right-censoring open intervals.

    A component needs at least ``min_intervals`` complete intervals that are not all equal.
    """
    with scratch_space(intervals.sparkSession) as materializer:
        return materialize(
            _fit_components(materializer(intervals), min_intervals, materializer)
        )


def _fit_components(
    intervals: DataFrame, min_intervals: int, materializer: Materializer
) -> DataFrame:
    complete_micros = "if(is_complete, micros, NULL)"
    component_stats = materializer(
        intervals.groupBy("component")
        .agg(
            expr("count_if(is_complete) AS intervals"),
            expr("count_if(NOT is_complete) AS open_intervals"),
            expr(f"avg({complete_micros}) / {DAY_MICROS} AS mean_interval_days"),
            expr(f"min({complete_micros}) < max({complete_micros}) AS varies"),
            expr("max(micros) AS longest"),
        )
        .where(col("varies") & (col("intervals") >= min_intervals))
    )
    fitted_params = (
        join_lookup(
            intervals, component_stats.select("component", "longest"), ["component"]
        )
        .where("longest IS NOT NULL")
        .withColumn("depth", expr("log1p((longest - micros) / micros)"))
        .groupBy("component", expr(f"floor(ln(depth) * {_BINS_PER_E_FOLD}) AS bin"))
        .agg(
            count("*").alias("members"),
            avg("depth").alias("centre"),
            stddev_pop("depth").alias("spread"),
            expr("sum(if(is_complete, depth, 0)) AS complete_depth"),
            count_if("is_complete").alias("complete"),
        )
        .groupBy("component")
        .applyInPandas(
            _maximize_likelihood, "component string, shape double, scale_share double"
        )
    )
    return component_stats.join(fitted_params, "component").selectExpr(
        "component",
        "intervals",
        "open_intervals",
        "mean_interval_days",
        "shape",
        f"scale_share * longest / {DAY_MICROS} AS scale_days",
    )


def _maximize_likelihood(bins: pd.DataFrame) -> pd.DataFrame:
    """Maximize the profile log-likelihood by bisecting its gradient, which decreases with shape."""
    depths = np.concatenate([bins.centre - bins.spread, bins.centre + bins.spread])
    counts = np.concatenate([bins.members, bins.members]) / 2
    num_complete = bins.complete.sum()
    mean_complete_depth = bins.complete_depth.sum() / num_complete

    low, high = _SHAPE_LIMITS
    for _ in range(_BISECTIONS):
        shape = np.sqrt(low * high)
        weights = counts * np.exp(-shape * depths)
        gradient = 1 / shape - mean_complete_depth + np.average(depths, weights=weights)
        low, high = (shape, high) if gradient > 0 else (low, shape)

    relative_scale = (weights.sum() / num_complete) ** (1 / shape)
    return pd.DataFrame(
        {
            "component": [bins.component.iloc[0]],
            "shape": [shape],
            "scale_share": [relative_scale],
        }
    )
