"""Spike detection: months in which a vehicle component's fault count far exceeds its baseline.

Every function takes monthly counts with the schema of `monthly_fault_counts`. Each (vehicle,
component) pair has at most one row per calendar month, so window partitions and collected arrays
stay small regardless of fault volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from upkeep.functions.baseline import Baseline, square
from upkeep.functions.dates import month_index
from upkeep.operators.enrichment import with_model_and_fleet

PAIR = ["vehicle_id", "component"]

ALERT_COLUMNS = (
    "vehicle_id",
    "vehicle_model",
    "fleet_id",
    "component",
    "period_month",
    "total_faults",
    "critical_faults",
    "avg_faults",
    "stddev_faults",
    "deviation_from_mean",
    "z_score",
    "is_anomaly",
    "alert_level",
)


@dataclass(frozen=True)
class Thresholds:
    """The z-score threshold for each alert level, and the minimum months in a baseline."""

    warning: float = 2
    critical: float = 3
    min_months: int = 3


def fault_baselines(
    counts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the baseline monthly count per vehicle and component, over months with faults."""
    totals = counts.groupBy(*PAIR).agg(
        *(expr.alias(name) for name, expr in _sample_sums().items()),
        F.max("total_faults").alias("max_faults"),
    )
    baseline = _baseline_from_sums()
    return totals.filter(col("months") >= thresholds.min_months).select(
        *PAIR,
        baseline.mean().alias("avg_faults"),
        baseline.stddev().alias("stddev_faults"),
        "max_faults",
        col("months").alias("months_observed"),
    )


def spike_alerts(
    counts: DataFrame,
    vehicles: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Detect spikes against each pair's full history, including the month being scored.

    ``vehicle_model`` and ``fleet_id`` come from the staged ``vehicles``, joined after filtering to
    alerts to keep the join small. If ``vehicles`` is None, these columns are passed through from
    ``counts`` when present.
    """
    history_window = Window.partitionBy(*PAIR)
    baseline = _baseline_from_sums()
    fault_count = col("total_faults")
    stats = counts.dropna(subset=PAIR).withColumns(
        {name: expr.over(history_window) for name, expr in _sample_sums().items()}
    )
    alerts = _build_alerts(stats, baseline, thresholds).withColumns(
        {
            "deviation_from_mean": baseline.deviation(fault_count),
            "z_score": baseline.rounded_z_score(fault_count),
            "is_anomaly": lit(True),
        }
    )
    enriched = alerts if vehicles is None else with_model_and_fleet(alerts, vehicles)
    return enriched.selectExpr(
        *(name for name in ALERT_COLUMNS if name in enriched.columns)
    )


def trailing_spike_alerts(
    counts: DataFrame, lookback_months: int = 12, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect spikes against a trailing window of preceding months, for early warning.

    After a pair's first fault, months without faults count as zero. Zeros affect only the sample
    size, not the sums, so missing months do not need to be filled in.
    """
    month_window = Window.partitionBy(*PAIR).orderBy("month_no")
    trailing_window = month_window.rangeBetween(-lookback_months, -1)
    sums = _sample_sums()
    baseline = _baseline_from_sums()
    elapsed_months = col("month_no") - first("month_no").over(month_window)
    stats = (
        counts.dropna(subset=[*PAIR, "period_month"])
        .withColumn("month_no", month_index("period_month"))
        .withColumns(
            {
                "months": least(elapsed_months, lit(lookback_months)),
                "total": sums["total"].over(trailing_window),
                "squares": sums["squares"].over(trailing_window),
            }
        )
    )
    return _build_alerts(stats, baseline, thresholds).select(
        *PAIR,
        "period_month",
        "total_faults",
        col("months").alias("baseline_months"),
        "avg_faults",
        "stddev_faults",
        baseline.z_score(col("total_faults")).alias("z_score"),
        "alert_level",
    )


def sigma_clipped_baselines(
    counts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute baselines with iterative sigma clipping, removing spikes until none remain.

    Clipping always removes a pair's largest counts, so one fold over the counts in descending order
    covers every iteration. The job makes a single pass however many iterations a pair needs.
    """
    sums = _sample_sums()
    samples = (
        counts.dropna(subset=[*PAIR, "period_month"])
        .groupBy(*PAIR)
        .agg(
            struct(*(expr.alias(name) for name, expr in sums.items())).alias("whole"),
            sort_array(collect_list("total_faults"), asc=False).alias("descending"),
        )
        .filter(col("whole.months") >= thresholds.min_months)
    )

    def clip(state: Column, count: Column) -> Column:
        """Remove ``count`` from the sample if it is a spike.

        In ``state``, ``basis`` is the sample at the start of the current iteration, ``rest`` is the
        remaining sample and ``done`` is the iteration count.
        """
        reference = state["basis"]
        remaining = state["rest"]
        iterations = state["done"]
        clipped = struct(
            (remaining["months"] - 1).alias("months"),
            (remaining["total"] - count).alias("total"),
            (remaining["squares"] - square(count)).alias("squares"),
        )
        clip_this_iter = (iterations > 0) & _baseline_from_sums(reference).is_spike(
            count, thresholds.warning
        )
        clip_next_iter = _baseline_from_sums(remaining).is_spike(
            count, thresholds.warning
        )
        return (
            when(clip_this_iter, _clipping_state(reference, clipped, iterations))
            .when(clip_next_iter, _clipping_state(remaining, clipped, iterations + 1))
            .otherwise(state)
        )

    initial_state = _clipping_state(col("whole"), col("whole"), lit(0))
    clipped_baseline = _baseline_from_sums(col("clipped.rest"))
    return samples.withColumn(
        "clipped", aggregate("descending", initial_state, clip)
    ).select(
        *PAIR,
        F.expr("whole.months AS months_observed"),
        F.expr("clipped.done AS rounds"),
        F.expr("whole.months - clipped.rest.months AS months_removed"),
        clipped_baseline.mean().alias("avg_faults"),
        clipped_baseline.stddev().alias("stddev_faults"),
    )


def _sample_sums() -> dict[str, Column]:
    faults = col("total_faults")
    return {
        "months": F.count("*"),
        "total": F.sum(faults),
        "squares": F.sum(square(faults)),
    }


def _baseline_from_sums(sample: Column | None = None) -> Baseline:
    """Build a baseline from the `_sample_sums` columns, or from a struct with the same fields."""
    get_field = col if sample is None else sample.getField
    return Baseline(get_field("months"), get_field("total"), get_field("squares"))


def _clipping_state(reference: Column, remaining: Column, iterations: Column) -> Column:
    return struct(
        reference.alias("basis"), remaining.alias("rest"), iterations.alias("done")
    )


def _build_alerts(
    stats: DataFrame, baseline: Baseline, thresholds: Thresholds
) -> DataFrame:
    faults = col("total_faults")
    has_history = col("months") >= thresholds.min_months
    is_critical = baseline.is_spike(faults, thresholds.critical)
    return stats.filter(
        has_history & baseline.is_spike(faults, thresholds.warning)
    ).withColumns(
        {
            "avg_faults": baseline.mean(),
            "stddev_faults": baseline.stddev(),
            "alert_level": when(is_critical, "critical").otherwise("warning"),
        }
    )
