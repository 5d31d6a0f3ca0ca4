"""Fault lifecycle analysis: preceding telemetry, repair backlog and recurrence after repair.

All functions take staged tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    unix_micros,
)

from upkeep.functions.dates import (
    DAY_SECONDS,
    HOUR_MICROS,
    HOUR_SECONDS,
    time_bucket,
    utc_month,
)
from upkeep.functions.measures import percentage
from upkeep.operators.asof import asof_join
from upkeep.operators.calendar import fill_months
from upkeep.operators.relational import join_lookup
from upkeep.operators.staging import filter_dated_faults


def telemetry_context(faults: DataFrame, telemetry: DataFrame) -> DataFrame:
    """As-of join each fault to its vehicle's latest snapshot, breaking ties by highest id."""
    snapshots = telemetry.selectExpr(
        "vehicle_id",
        "telemetry_id",
        "recorded_at",
        "battery_soh_pct",
        "battery_temp_c",
        "motor_temp_c",
        "ota_version",
    )
    events = faults.selectExpr(
        "fault_id", "vehicle_id", "component", "severity", "occurred_at"
    )
    return asof_join(events, snapshots, "vehicle_id", "occurred_at", "recorded_at")


def software_fault_rates(faults: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute faults per 1,000 vehicle-weeks by software version and component to spot bad updates.

    Each fault is attributed to the version its vehicle last reported. A vehicle-week is a seven-day
    bucket in which a vehicle reported the version at least once.

    Every version has a row for each component that ever faulted, so fault-free versions show a rate
    of 0. If there are no faults at all, the component is null. Faults that precede a vehicle's
    first report are grouped under a null version, with null vehicle-weeks and a null rate.
    """
    versions = telemetry.select("vehicle_id", "recorded_at", "ota_version").dropna()
    events = filter_dated_faults(faults).select(
        "vehicle_id", "component", "occurred_at"
    )
    week = time_bucket("recorded_at", 7 * DAY_SECONDS)
    exposure = (
        versions.groupBy("ota_version")
        .agg(count_distinct("vehicle_id", week).alias("vehicle_weeks"))
        .withColumn("components", events.select(collect_set("component")).scalar())
        .select(
            "ota_version",
            explode_outer("components").alias("component"),
            "vehicle_weeks",
        )
    )
    return (
        asof_join(events, versions, "vehicle_id", "occurred_at", "recorded_at")
        .unionByName(exposure, allowMissingColumns=True)
        .groupBy("ota_version", "component")
        .agg(
            count("occurred_at").alias("faults"),
            F.max("vehicle_weeks").alias("vehicle_weeks"),
        )
        .withColumn("faults_per_1000_weeks", expr("1000 * faults / vehicle_weeks"))
    )


def unrepaired_backlog(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Count opened, repaired and outstanding faults per component and month.

    A fault is closed by its first repair that ends at or after the fault time. Only that repair's
    month matters, so repairs are aggregated to the latest end per fault and month before the join.
    """
    monthly_repairs = repairs.groupBy(
        "fault_id", utc_month("repair_end").alias("month")
    ).agg(F.max("repair_end").alias("last_end"))
    fault_lifecycles = (
        filter_dated_faults(faults)
        .join(monthly_repairs, "fault_id", "left")
        .groupBy("fault_id", "component", utc_month("occurred_at").alias("opened_in"))
        .agg(expr("min(if(last_end >= occurred_at, month, NULL)) AS repaired_in"))
    )
    monthly_counts = (
        fault_lifecycles.selectExpr(
            "component",
            "stack(2, opened_in, true, repaired_in, false) AS (period_month, opens)",
        )
        .filter("period_month IS NOT NULL")
        .groupBy("component", "period_month")
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS repaired"))
    )
    cumulative_window = Window.partitionBy("component").orderBy("period_month")
    return fill_months(monthly_counts, ["component"]).withColumn(
        "backlog", expr("sum(opened - repaired)").over(cumulative_window)
    )


def repair_comebacks(
    repairs: DataFrame, faults: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Compute the share of repairs soon followed by a new fault, per service center and component.

    Timestamps are grouped into buckets of ``within_hours``. A repeat fault falls either later in
    the repair's bucket or early enough in the next, so only the last fault of the same bucket and
    the first of the next need checking. Each repair therefore joins to one aggregate row instead
    of all of its vehicle's faults.
    """
    join_keys = ["vehicle_id", "component", "span"]
    bucket_seconds = within_hours * HOUR_SECONDS
    fault_bounds = (
        filter_dated_faults(faults)
        .withColumn("own", time_bucket("occurred_at", bucket_seconds))
        .withColumn("span", expr("explode(array(own, own - 1))"))
        .groupBy(*join_keys)
        .agg(
            expr("max(if(span = own, unix_micros(occurred_at), NULL)) AS last_here"),
            expr("min(if(span < own, unix_micros(occurred_at), NULL)) AS first_next"),
        )
    )
    bucketed_repairs = repairs.filter(
        "vehicle_id IS NOT NULL AND component IS NOT NULL"
    ).withColumns(
        {
            "span": time_bucket("repair_end", bucket_seconds),
            "ended": unix_micros("repair_end"),
        }
    )
    has_comeback = expr(
        f"last_here > ended OR first_next - ended <= {within_hours * HOUR_MICROS}"
    )
    return (
        join_lookup(bucketed_repairs, fault_bounds, join_keys)
        .groupBy("service_center", "component")
        .agg(count("*").alias("repairs"), count_if(has_comeback).alias("comebacks"))
        .withColumn("comeback_pct", percentage(col("comebacks"), col("repairs")))
    )
