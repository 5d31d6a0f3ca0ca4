"""Replay rejected records after their suppliers have corrected them.

Corrections arrive in a separate landing folder, in each feed's usual format, and are matched to
dead letters by ID only. Dead letters are immutable; a separate table tracks which are closed.
"""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from upkeep.functions.dates import timestamp_literal
from upkeep.functions.frames import union_all
from upkeep.operators.admission import (
    INSERTED,
    KNOWN_ID,
    classify_incremental_load,
    is_rejection,
    with_audit_columns,
)
from upkeep.operators.relational import join_lookup
from upkeep.plans.incremental import scheduled_run_time
from upkeep.schemas import (
    CLOSED_DEAD_LETTERS,
    DEAD_LETTERS,
    DECLARED_SCHEMAS,
    RAW_TABLES,
    REFUSED_CORRECTIONS,
    RawTable,
)
from upkeep.session import run_in_parallel
from upkeep.sources.arrivals import new_files
from upkeep.sources.landing import list_deliveries
from upkeep.sources.scratch import scratch_space
from upkeep.sources.warehouse import Parts, Warehouse

UNMATCHED = "no open letter"

_REFUSED = "refused"


def replay_corrections(
    warehouse: Warehouse,
    corrections_dir: str,
    run_time: datetime | None = None,
    tables: Sequence[RawTable] = RAW_TABLES,
) -> DataFrame:
    """Load corrections for open dead letters, delivery by delivery; return `dead_letter_status`.

    The incremental load rules apply, except that no record is late. An ID's dead letters are marked
    ``replayed`` once a correction is inserted, or ``superseded`` if the ID is already stored.
    Corrections that match no open dead letter or are still invalid go to `REFUSED_CORRECTIONS`.

    A delivery's rows, closed dead letters and file registrations are published atomically, so
    repeating or resuming a replay is idempotent. Existing rows and watermarks are unchanged.
    """

    def replay_table(table: RawTable) -> None:
        deliveries = list_deliveries(warehouse.spark, corrections_dir, table)
        with new_files(warehouse, "replay", table, deliveries) as arrivals:
            for name in arrivals.names:
                run_timestamp = timestamp_literal(run_time or scheduled_run_time(name))
                staged = _stage_delivery(
                    warehouse, table, arrivals.records([name]), run_timestamp
                )
                warehouse.publish_parts({**staged, **arrivals.registration(name)})

    run_in_parallel(warehouse.spark, replay_table, tables)
    return dead_letter_status(warehouse)


def dead_letter_status(warehouse: Warehouse) -> DataFrame:
    """Return every dead letter with its ``status`` and the row count of its raw table.

    Closed dead letters also include ``closed_at`` and the matching row's vehicle and event time.
    """
    tables = warehouse.tables()

    def get_table_status(table: RawTable) -> DataFrame:
        is_from_table = col("source_table") == table.name
        closed = tables[CLOSED_DEAD_LETTERS].filter(is_from_table)
        existing = tables[table.name].selectExpr(
            f"{table.key} AS record_id",
            "vehicle_id",
            f"timestamp({table.event_time or 'NULL'}) AS event_time",
        )
        matched = existing.join(
            closed.select("record_id").distinct(), "record_id", "semi"
        )
        details = join_lookup(closed, matched, ["record_id"]).drop(
            "source_table", "record_id"
        )
        dead_letters = tables[DEAD_LETTERS].filter(is_from_table).drop("event_time")
        return dead_letters.join(details, "letter_id", "left").select(
            "source_table",
            "delivered_on",
            "record_id",
            "reason",
            expr("coalesce(status, 'open') AS status"),
            "closed_at",
            "vehicle_id",
            "event_time",
            tables[table.name].select(count("*")).scalar().alias("table_rows"),
        )

    return union_all(map(get_table_status, RAW_TABLES))


def _stage_delivery(
    warehouse: Warehouse, table: RawTable, records: DataFrame, run_time: Column
) -> dict[str, Parts]:
    """Stage one delivery's inserted rows, rejected corrections and closed dead letters."""
    dead_letters = warehouse.read(DEAD_LETTERS).filter(
        col("source_table") == table.name
    )
    unresolved = dead_letters.join(
        warehouse.read(CLOSED_DEAD_LETTERS), "letter_id", "anti"
    )
    open_ids = unresolved.selectExpr(
        f"record_id AS {table.key}", "true AS is_awaited"
    ).distinct()

    with scratch_space(warehouse.spark) as materialize:
        flagged = materialize(join_lookup(records, open_ids, [table.key]))
        matched = classify_incremental_load(
            flagged.filter("is_awaited"), table, warehouse.read(table.name)
        )
        unmatched = flagged.filter("is_awaited IS NULL").withColumn(
            "outcome", lit(UNMATCHED)
        )
        routed = warehouse.stage(
            table.name,
            with_audit_columns(
                matched.unionByName(unmatched).drop("is_awaited"), table, run_time
            ),
            by=when(is_rejection("reason"), _REFUSED).otherwise(col("reason")),
            rebalance=False,
        )

    resolved = warehouse.read(routed.only([INSERTED, KNOWN_ID])).selectExpr(
        f"{table.key} AS record_id",
        f"if(reason = '{INSERTED}', 'replayed', 'superseded') status",
    )
    closed = (
        join_lookup(unresolved, resolved.distinct(), ["record_id"])
        .filter("status IS NOT NULL")
        .select(
            "letter_id",
            "source_table",
            "record_id",
            "status",
            run_time.alias("closed_at"),
        )
    )
    batch_prefix = f"corrected/{uuid4().hex}"
    return {
        CLOSED_DEAD_LETTERS: warehouse.stage(CLOSED_DEAD_LETTERS, closed),
        **{
            name: routed.only([outcome])
            .prefixed(batch_prefix)
            .read_as(DECLARED_SCHEMAS[name])
            for name, outcome in (
                (table.name, INSERTED),
                (REFUSED_CORRECTIONS, _REFUSED),
            )
        },
    }
