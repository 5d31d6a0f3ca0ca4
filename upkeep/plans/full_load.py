"""Full load: overwrite the raw tables with all data in a landing directory."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, when

from upkeep.functions.dates import timestamp_literal
from upkeep.functions.frames import union_all
from upkeep.operators.admission import (
    classify_full_load,
    is_rejection,
    with_audit_columns,
)
from upkeep.operators.relational import row_counts
from upkeep.plans.layout import history_partition
from upkeep.schemas import DECLARED_SCHEMAS, QUARANTINE, RAW_TABLES, RawTable
from upkeep.session import run_in_parallel
from upkeep.sources.landing import read_feed
from upkeep.sources.scratch import scratch_space
from upkeep.sources.warehouse import Warehouse


def load_in_full(
    warehouse: Warehouse, landing: str, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite the four raw tables and return counts of rows read, loaded, rejected and stored.

    Each table's rejected records replace its previous ones in the quarantine table. If a feed fails
    or yields no valid rows, its table keeps its existing rows.
    """
    return union_all(
        run_in_parallel(
            warehouse.spark,
            lambda t: _load_table(warehouse, landing, t, run_time),
            RAW_TABLES,
        )
    )


def _load_table(
    warehouse: Warehouse, landing: str, table: RawTable, run_time: datetime | None
) -> DataFrame:
    partition = when(is_rejection("reason"), f"rejected/{table.name}").otherwise(
        concat(lit("kept/"), history_partition(table))
    )
    with scratch_space(warehouse.spark) as materialize:
        records = read_feed(
            warehouse.spark, landing, table, strict=True, store=materialize
        )
        classified = with_audit_columns(
            classify_full_load(records, table), table, timestamp_literal(run_time)
        )
        staged_parts = warehouse.stage(table.name, classified, by=partition)
    valid_parts = staged_parts.under("kept", table.stored_schema)
    rejected_parts = staged_parts.under("rejected", DECLARED_SCHEMAS[QUARANTINE])

    warehouse.publish_parts({QUARANTINE: rejected_parts}, drop=[table.name])
    if valid_parts.folders:
        warehouse.publish({table.name: valid_parts})

    metrics = {
        "rows_loaded": valid_parts,
        "rows_rejected": rejected_parts,
        "row_count": table.name,
    }
    counts = row_counts(
        {name: warehouse.read(source) for name, source in metrics.items()}, "figure"
    )
    return counts.selectExpr(
        f"'{table.name}' AS table_name",
        "sum(row_count) FILTER (WHERE figure != 'row_count') AS rows_read",
        *(
            f"sum(row_count) FILTER (WHERE figure = '{name}') AS {name}"
            for name in metrics
        ),
    )
