"""As-of join: match each event to the latest reading for its key at or before the event time.

Events and readings are unioned into one timeline per key, and the latest reading is forward-filled.
This avoids a pairwise join and shuffles the rows once. A hot key's timeline would be too large for
one task, so it is split into hourly buckets, each seeded with the last reading before it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from upkeep.functions.dates import HOUR_SECONDS, time_bucket

# Caps the list of hot keys. A key beyond the cap is still joined correctly, in a single bucket, and
# holds less than a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time: str,
    reading_time: str,
    hot_key_threshold: int = 50_000,
) -> DataFrame:
    """Add the non-key columns of ``readings`` to every event; they are null if no reading matches.

    Null keys and timestamps never match. Ties on timestamp go to the greatest reading, comparing
    columns in order. A key is hot if it has more than ``hot_key_threshold`` rows; these counts are
    computed eagerly.
    """
    value_cols = [column for column in readings.columns if column != key]
    reading = struct(
        reading_time, *(column for column in value_cols if column != reading_time)
    )
    timed_events = events.withColumns({"_at": col(event_time), "_is_event": lit(True)})
    timed_readings = readings.filter(isnotnull(key) & isnotnull(reading_time)).select(
        key, col(reading_time).alias("_at"), reading.alias("_reading")
    )
    timeline = timed_events.unionByName(timed_readings, allowMissingColumns=True)

    hot_keys = _find_hot_keys(timeline.select(key).dropna(), hot_key_threshold)
    # Bucket events with a null key or timestamp by row hash to avoid skew. Null timestamps sort
    # first, so those events never pick up a reading.
    bucket = (
        when(isnull(key) | isnull("_at"), xxhash64(*events.columns))
        .when(col(key).isin(hot_keys), time_bucket("_at", HOUR_SECONDS))
        .otherwise(0)
    )
    timeline = timeline.withColumn("_piece", bucket)
    if hot_keys:
        hot_rows = timeline.filter(col(key).isin(hot_keys) & isnotnull("_at"))
        timeline = timeline.unionByName(
            _carry_forward_readings(hot_rows, key), allowMissingColumns=True
        )

    fill_window = (
        Window.partitionBy(key, "_piece")
        .orderBy(asc_nulls_first("_at"), asc_nulls_last("_reading"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_reading", last("_reading", ignorenulls=True).over(fill_window)
        )
        .filter("_is_event")
        .selectExpr(*events.columns, *(f"_reading.{column}" for column in value_cols))
    )


def _find_hot_keys(keys: DataFrame, threshold: int) -> list:
    counts = keys.groupBy(keys.columns).count().filter(col("count") > threshold)
    return [
        key for key, _ in counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    ]


def _carry_forward_readings(hot_rows: DataFrame, key: str) -> DataFrame:
    """For each hourly bucket with an event, return the latest reading from earlier buckets."""
    preceding = (
        Window.partitionBy(key)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timed_reading = when(isnotnull("_reading"), struct("_at", "_reading"))
    return (
        hot_rows.groupBy(key, "_piece")
        .agg(
            F.max(timed_reading).alias("closing"), F.max("_is_event").alias("has_event")
        )
        .withColumn("opening", last("closing", ignorenulls=True).over(preceding))
        .filter("has_event AND opening IS NOT NULL")
        .select(key, "_piece", "opening.*")
    )
