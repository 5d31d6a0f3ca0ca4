"""Validation and deduplication of incoming records.

The classifiers take records from `read_feed` and return every one with an ``outcome``. A record is
pending while its outcome is null. Ties between duplicates go to the lowest column values, so
outcomes do not depend on record or file order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
)

from upkeep.operators.relational import SALT, join_lookup, label_duplicates, with_salt
from upkeep.schemas import RawTable
from upkeep.sources.scratch import Materializer

INSERTED = "inserted"
LATE = "late"
KNOWN_ID = "known id"
UNREADABLE = "unreadable"
MISSING_ID = "missing id"
REPEATED_ID = "repeated id"

# Sentinel delivery name for rows that are already stored. Sorts before any real delivery name.
_MIN_DELIVERY_NAME = ""


def tiebreak_order(table: RawTable) -> list[Column]:
    """Return the sort order that breaks ties between records with the same id."""
    return [asc_nulls_last(column) for column in table.fields if column != table.key]


def has_accepted_values(table: RawTable) -> dict[str, Column]:
    """Build an accepted-values check for each restricted column. Nulls fail the check."""
    return {
        column: coalesce(col(column).isin(*values), lit(False))
        for column, values in table.accepted.items()
    }


def classify_full_load(records: DataFrame, table: RawTable) -> DataFrame:
    """Assign outcomes for a full load, keeping each id's record from its latest delivery."""
    reason = when(~col("is_readable"), UNREADABLE).when(isnull(table.key), MISSING_ID)
    if table.alternate_key:
        reason = reason.when(isnull(table.alternate_key), _invalid_alternate_key(table))
    latest_first = [desc("delivery"), *tiebreak_order(table)]
    validated = with_salt(records, "record_uid").withColumn("outcome", reason)
    return _finalize_outcomes(
        _mark_duplicates(validated, table.key, latest_first, REPEATED_ID), table
    )


def classify_incremental_load(
    records: DataFrame,
    table: RawTable,
    existing: DataFrame,
    watermarks: Mapping[str, int] | None = None,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Assign outcomes for appending deliveries to ``existing``, as if loaded sequentially.

    ``watermarks`` holds the high-water mark before each delivery, in epoch microseconds; if
    omitted, no record is late. Each id is taken from the first delivery with a valid record for it,
    so any number of deliveries take one pass. A table with an alternate key must be passed one
    delivery at a time instead: an otherwise valid record can still be rejected on that key, which
    leaves its id available to the next delivery.

    ``records`` should be materialized. It is scanned twice, so that records that are late or fail
    row-level validation can skip the shuffle.

    Pass ``materialize`` for large deliveries; see `find_existing_ids`.
    """
    reason = when(~col("is_readable"), UNREADABLE)
    if table.event_time and watermarks:
        is_new = unix_micros(table.event_time) > lookup_by_delivery(watermarks)
        reason = reason.when(~coalesce(is_new, lit(False)), LATE)
    for column, is_accepted in has_accepted_values(table).items():
        reason = reason.when(~is_accepted, f"invalid {column} value")
    reason = reason.when(isnull(table.key), MISSING_ID)
    validated = records.withColumn("outcome", reason)
    candidates = with_salt(validated.filter("outcome IS NULL"), "record_uid")

    if table.alternate_key:
        existing_ids = existing.select(
            table.key, lit(_MIN_DELIVERY_NAME).alias("_owner")
        )
        joined = join_lookup(candidates, existing_ids, [table.key])
    else:
        first_deliveries = _first_delivery_of_late_ids(
            candidates, existing, table.key, materialize
        )
        joined = candidates.join(first_deliveries, [table.key, SALT], "left")
    candidates = _set_outcome_where(joined, "_owner < delivery", KNOWN_ID).drop(
        "_owner"
    )
    candidates = _mark_duplicates(
        candidates, table.key, tiebreak_order(table), REPEATED_ID
    )

    if column := table.alternate_key:
        existing_keys = existing.selectExpr(column, "true AS _in_use").distinct()
        checked = join_lookup(candidates, existing_keys, [column])
        is_invalid = f"{column} IS NULL OR _in_use"
        candidates = _set_outcome_where(
            checked, is_invalid, _invalid_alternate_key(table)
        ).drop("_in_use")
    return _finalize_outcomes(candidates, table).unionByName(
        validated.filter("outcome IS NOT NULL")
    )


def lookup_by_delivery(values: Mapping[str, int]) -> Column:
    """Look up the value for each record's delivery."""
    pairs = (lit(item) for pair in values.items() for item in pair)
    return create_map(*pairs)[col("delivery")].cast("bigint")


def find_existing_ids(
    existing: DataFrame,
    records: DataFrame,
    key: str,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Return the ids in ``existing`` that also appear in ``records``.

    The scan cannot be pruned by time, because an id may be redelivered with a new timestamp.

    With this join order, Spark can broadcast the ids of a small delivery and scan one column of the
    existing table without shuffling it. For a large delivery, ``materialize`` first writes out only
    the ids at or below the maximum existing id. Ids tend to increase, so there are usually few of
    these, and Spark broadcasts them if their files are small enough.
    """
    existing_ids = existing.select(key)
    incoming_ids = records.select(key).distinct()
    if materialize:
        incoming_ids = materialize(
            incoming_ids.filter(col(key) <= existing_ids.select(F.max(key)).scalar())
        )
    return existing_ids.join(incoming_ids, key, "semi")


def with_audit_columns(
    classified: DataFrame, table: RawTable, run_time: Column
) -> DataFrame:
    """Add audit columns for inserted, skipped and dead-letter records, null where not applicable.

    A single write can then route every record to its destination. Nulls take almost no space.
    """
    is_inserted = col("outcome") == INSERTED
    is_excluded = ~is_inserted
    is_rejected = is_rejection("outcome")
    event_time = (
        col(table.event_time) if table.event_time else lit(None).cast("timestamp")
    )
    return classified.withColumns(
        {
            "loaded_at": when(is_inserted, run_time),
            "source_table": lit(table.name),
            "reason": col("outcome"),
            "record_id": when(is_excluded, col(table.key)),
            "event_time": when(is_excluded, event_time),
            "letter_id": when(is_rejected, col("record_uid")),
            "failed_at": when(is_rejected, run_time),
            "record_data": when(is_rejected, col("record_data")),
        }
    ).drop("is_readable", "outcome")


def is_rejection(outcome_col: str) -> Column:
    """Check whether an outcome is a rejection. Late records and known ids are only skipped."""
    return ~col(outcome_col).isin(INSERTED, LATE, KNOWN_ID)


def _first_delivery_of_late_ids(
    candidates: DataFrame,
    existing: DataFrame,
    key: str,
    materialize: Materializer | None,
) -> DataFrame:
    """Return the redelivered ids, each with the first delivery that contained it.

    The result is keyed by id and salt. Joining on both spreads a hot id across partitions, and
    leaves the records partitioned for the first deduplication stage.
    """
    incoming = candidates.filter("outcome IS NULL").select(key, SALT, "delivery")
    existing_ids = find_existing_ids(existing, incoming, key, materialize)
    occurrences = incoming.unionByName(
        existing_ids.withColumn("delivery", lit(_MIN_DELIVERY_NAME)),
        allowMissingColumns=True,
    )
    id_window = Window.partitionBy(key)
    return (
        occurrences.groupBy(key, SALT)
        .agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
        .withColumn("_owner", F.min("first").over(id_window))
        .filter("_owner < last")
        .select(key, SALT, "_owner")
    )


def _set_outcome_where(records: DataFrame, condition: str, outcome: str) -> DataFrame:
    """Set ``outcome`` on the pending records that match a SQL condition."""
    return records.withColumn(
        "outcome", coalesce("outcome", when(expr(condition), outcome))
    )


def _mark_duplicates(
    records: DataFrame, key: str, order: Sequence[Column], outcome: str
) -> DataFrame:
    """Set ``outcome`` on all but the first pending record for each key."""
    return label_duplicates(
        records, key, [*order, asc("record_uid")], "outcome", outcome
    )


def _finalize_outcomes(records: DataFrame, table: RawTable) -> DataFrame:
    """Keep the lowest id per alternate key, then mark the remaining pending records as inserted."""
    if table.alternate_key:
        label = _invalid_alternate_key(table)
        records = _mark_duplicates(
            records, table.alternate_key, [asc(table.key)], label
        )
    return records.fillna(INSERTED, ["outcome"]).drop(SALT)


def _invalid_alternate_key(table: RawTable) -> str:
    return f"invalid {table.alternate_key}"
