"""Jobs for the late-arriving and updated records that the incremental load skips."""

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, expr

from upkeep.functions.dates import timestamp_literal
from upkeep.operators.admission import (
    tiebreak_order,
    has_accepted_values,
    find_existing_ids,
)
from upkeep.operators.relational import first_per_key
from upkeep.plans.layout import history_partition
from upkeep.schemas import FAULTS, RawTable
from upkeep.sources.landing import read_feed
from upkeep.sources.scratch import Materializer, scratch_space
from upkeep.sources.warehouse import FILE_PATH, Parts, Warehouse

FAULT_CHANGES = "fault_status_changes"


def backfill(
    warehouse: Warehouse,
    landing: str,
    table: RawTable,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append and return landed events whose id is not yet stored, however late they arrived.

    Duplicate ids resolve to the earliest delivery. Existing rows and the watermark are unchanged.
    """
    if table.event_time is None:
        raise ValueError(
            f"{table.name} has no event time, so none of its records is ever late"
        )
    with scratch_space(warehouse.spark) as materialize:
        candidates = _read_valid_candidates(
            warehouse, landing, table, asc("delivery"), materialize
        )
        existing_ids = find_existing_ids(
            warehouse.read(table.name), candidates, table.key
        )
        new_records = candidates.join(existing_ids, table.key, "anti").withColumn(
            "loaded_at", timestamp_literal(run_time)
        )
        new_parts = warehouse.stage(table.name, new_records).prefixed("backfill")
    warehouse.publish_parts({table.name: new_parts.read_as(table.stored_schema)})
    return warehouse.read(new_parts).selectExpr(*table.fields, "delivered_on")


def merge_fault_status(
    warehouse: Warehouse, landing: str, run_time: datetime | None = None
) -> DataFrame:
    """Upsert landed faults so that newly resolved ones no longer count as open.

    Duplicate ids resolve to the latest delivery. New faults are inserted; for existing faults, only
    ``resolved`` is updated. Only files containing an updated fault are rewritten, and the changes
    are appended to an audit table in the same commit. Returns every fault with this run's
    ``merge_action``.
    """
    existing_parts = warehouse.parts(FAULTS.name)
    with scratch_space(warehouse.spark) as materialize:
        candidates = _read_valid_candidates(
            warehouse, landing, FAULTS, desc("delivery"), materialize
        )
        detected_changes = _detect_changes(
            warehouse, existing_parts, candidates
        ).withColumn("loaded_at", timestamp_literal(run_time))
        audit_parts = warehouse.stage(FAULT_CHANGES, detected_changes)

    changes = warehouse.read(audit_parts)
    updates = changes.filter("merge_action = 'updated'")
    # Collects at most one path per data file in the table.
    stale_files = [path for (path,) in updates.select("stored_in").distinct().collect()]
    columns = [*FAULTS.fields, "loaded_at"]
    merged = (
        _with_file_path(warehouse, existing_parts)
        .filter(col("stored_in").isin(stale_files))
        .join(
            updates.selectExpr("fault_id", "resolved AS now_resolved"),
            "fault_id",
            "left",
        )
        .withColumn("resolved", coalesce("now_resolved", "resolved"))
        .selectExpr(*columns)
        .unionByName(changes.filter("merge_action = 'inserted'").selectExpr(*columns))
    )
    merged_parts = warehouse.stage(FAULTS.name, merged, by=history_partition(FAULTS))
    merged_parts = replace(
        merged_parts.prefixed(f"merged/{uuid4().hex}"), retired=stale_files
    )
    warehouse.publish_parts({FAULTS.name: merged_parts, FAULT_CHANGES: audit_parts})
    return (
        warehouse.read(FAULTS.name)
        .join(changes.select("fault_id", "merge_action"), "fault_id", "left")
        .selectExpr(
            *FAULTS.fields, "coalesce(merge_action, 'unchanged') AS merge_action"
        )
    )


def _read_valid_candidates(
    warehouse: Warehouse,
    landing: str,
    table: RawTable,
    order_by: Column,
    materialize: Materializer,
) -> DataFrame:
    """Read the landed records that pass row-level validation, deduplicated by id."""
    is_valid = expr(f"is_readable AND {table.key} IS NOT NULL")
    for is_accepted in has_accepted_values(table).values():
        is_valid &= is_accepted
    records = read_feed(warehouse.spark, landing, table, strict=True, store=materialize)
    valid_records = records.filter(is_valid).drop(
        "is_readable", "record_data", "record_uid"
    )
    return materialize(
        first_per_key(valid_records, table.key, [order_by, *tiebreak_order(table)])
    )


def _with_file_path(warehouse: Warehouse, parts: Parts) -> DataFrame:
    """Read the given parts, adding each row's file path as ``stored_in``."""
    path_expr = FILE_PATH if parts.folders else "string(NULL)"
    return warehouse.read(parts).selectExpr("*", f"{path_expr} AS stored_in")


def _detect_changes(
    warehouse: Warehouse, existing_parts: Parts, candidates: DataFrame
) -> DataFrame:
    """Return candidate faults that are new or changed status, using one scan of two columns."""
    existing_status = _with_file_path(warehouse, existing_parts).selectExpr(
        "fault_id", "resolved AS was_resolved", "stored_in"
    )
    matches = existing_status.join(candidates, "fault_id", "semi")
    action_expr = "CASE WHEN stored_in IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        candidates.join(matches, "fault_id", "left")
        .filter(
            "stored_in IS NULL OR (resolved IS NOT NULL AND NOT resolved <=> was_resolved)"
        )
        .withColumn("merge_action", expr(action_expr))
    )
