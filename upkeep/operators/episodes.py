"""Sessionization of faults into episodes per vehicle and component."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    lag,
    lit,
    unix_micros,
)

from upkeep.functions.dates import HOUR_MICROS, HOUR_SECONDS, time_bucket
from upkeep.functions.measures import sum_counts, sum_money, repair_cost
from upkeep.operators.staging import filter_dated_faults
from upkeep.schemas import SEVERITIES


def fault_episodes(
    faults: DataFrame, repairs: DataFrame, gap_hours: int = 24
) -> DataFrame:
    """Group consecutive staged faults at most ``gap_hours`` apart into one row per episode.

    Each episode has its start and end time, total and open fault counts, worst severity, and the
    count and cost of the staged repairs for its faults.

    Faults are pre-aggregated into time buckets as long as the gap, since faults in one bucket always
    share an episode. The window that links buckets then sees one row each, even for a hot key.
    """
    keys = ["vehicle_id", "component"]
    severity_order = lit(list(SEVERITIES))
    repair_totals = repairs.groupBy("fault_id").agg(
        count("*").alias("repairs"), F.sum(repair_cost()).alias("repair_cost")
    )
    buckets = (
        filter_dated_faults(faults)
        .join(repair_totals, "fault_id", "left")
        .groupBy(
            *keys, time_bucket("occurred_at", gap_hours * HOUR_SECONDS).alias("span")
        )
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("faults"),
            expr("count_if(NOT is_resolved) AS open_faults"),
            F.min(array_position(severity_order, col("severity"))).alias("rank"),
            F.sum("repairs").alias("repairs"),
            F.sum("repair_cost").alias("repair_cost"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("span")
    gap_micros = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
    return (
        buckets.withColumn("is_break", gap_micros > gap_hours * HOUR_MICROS)
        .withColumn("episode", count_if("is_break").over(window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("faults").alias("faults"),
            F.sum("open_faults").alias("open_faults"),
            element_at(severity_order, F.min("rank").cast("int")).alias(
                "worst_severity"
            ),
            sum_counts("repairs").alias("repairs"),
            sum_money("repair_cost").alias("repair_cost"),
        )
        .drop("episode")
    )
