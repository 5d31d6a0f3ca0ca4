"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def fill_months(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add missing ``period_month`` rows, from each series' first month to the last month overall.

    ``keys`` identify a series. All other columns are measures and are zero-filled in the new rows.
    """
    measures = [
        column for column in monthly.columns if column not in (*keys, "period_month")
    ]
    # Taking the bounds from whole rows keeps every use of ``monthly`` identical after column
    # pruning, so Spark computes its shuffle once.
    row = struct("period_month", *measures, *keys)

    def get_month(boundary_row: Column) -> Column:
        return boundary_row["period_month"]

    bounds = monthly.groupBy(*keys).agg(
        get_month(F.min(row)).alias("first"), get_month(F.max(row)).alias("last")
    )
    if keys:
        bounds = bounds.withColumn(
            "last", monthly.select(get_month(F.max(row))).scalar()
        )
    month_spine = bounds.selectExpr(
        *keys, "explode(sequence(first, last, INTERVAL 1 MONTH)) AS period_month"
    )
    return month_spine.join(monthly, [*keys, "period_month"], "left").fillna(
        0, measures
    )
