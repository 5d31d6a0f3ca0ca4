"""Dashboard panels for the fault-spike alerts from `spike_alerts`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last

from upkeep.operators.relational import rank_top_n


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Return a single row of alert counts, in total and per level."""
    return alerts.selectExpr(
        "count(*) AS total_alerts",
        "count_if(alert_level = 'critical') AS critical_alerts",
        "count_if(alert_level = 'warning') AS warning_alerts",
    )


def top_anomalies(alerts: DataFrame, size: int = 20) -> DataFrame:
    """Return the alerts with the highest z-scores, breaking ties by latest month."""
    order = [
        desc("z_score"),
        desc_nulls_last("period_month"),
        asc("vehicle_id"),
        asc("component"),
    ]
    return rank_top_n(alerts, order, size).selectExpr(
        "rank_no",
        "vehicle_id",
        "vehicle_model",
        "fleet_id",
        "component",
        "period_month",
        "total_faults",
        "z_score",
        "alert_level",
    )


def alert_table(alerts: DataFrame) -> DataFrame:
    """Format alerts for display: the month as text, the mean rounded half-even to one decimal."""
    return alerts.selectExpr(
        "alert_level",
        "vehicle_id",
        "vehicle_model",
        "component",
        "date_format(period_month, 'yyyy-MM') AS period_month",
        "total_faults",
        "CAST(bround(avg_faults, 1) AS decimal(18,1)) AS avg_faults",
        "z_score",
    )
