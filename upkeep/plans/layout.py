"""Table partitioning, and merge helpers that rewrite only the affected partitions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, trunc

from upkeep.functions.dates import utc_date
from upkeep.schemas import RawTable
from upkeep.sources.scratch import scratch_space
from upkeep.sources.warehouse import Parts, Warehouse, build_partition_name


def history_partition(table: RawTable) -> Column:
    """Return the partition expression for a raw table.

    Events are partitioned by quarter, so time filters skip files and corrections rewrite less data.
    """
    if table.event_time is None:
        return lit("all")
    return build_partition_name(trunc(utc_date(table.event_time), "quarter"))


def merge_totals(
    warehouse: Warehouse,
    name: str,
    existing: Parts | None,
    deltas: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    agg_funcs: Mapping[str, str] | None = None,
) -> Parts:
    """Stage a table of running totals with ``deltas`` merged in, and return all its partitions.

    Only the months present in ``deltas`` are read and rewritten.

    Args:
        existing: The table's current partitions, if it exists.
        keys: The columns that identify a row. Must include ``period_month``.
        finalize: Adds columns derived from the totals, such as rounded means.
        agg_funcs: The SQL aggregate function for each measure that should not be summed.
    """
    agg_exprs = [
        expr(
            f"CAST({(agg_funcs or {}).get(column, 'sum')}({column}) AS {dtype}) AS {column}"
        )
        for column, dtype in deltas.dtypes
        if column not in keys
    ]

    def stage_totals(df: DataFrame) -> Parts:
        return warehouse.stage(
            name, finalize(df.groupBy(*keys).agg(*agg_exprs)), by="period_month"
        )

    if existing is None:
        return stage_totals(deltas)
    deltas.persist()
    try:
        months = (
            deltas.select(build_partition_name("period_month")).distinct().collect()
        )
        affected = warehouse.read(existing.only([month for (month,) in months]))
        return existing.updated(
            stage_totals(affected.selectExpr(*deltas.columns).unionByName(deltas))
        )
    finally:
        deltas.unpersist()


def upsert_by_key(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    by: Column | str,
    delete_keys: DataFrame | None = None,
) -> Parts:
    """Stage an upsert of ``updates`` by key, and return all the table's partitions.

    Only partitions that lose or gain a row are rewritten. The rest are scanned for keys only.

    Args:
        by: The table's partition column or expression.
        delete_keys: Keys of the stored rows to delete, if a superset of the keys in ``updates``.
    """
    if (existing := warehouse.find(name)) is None:
        return warehouse.stage(name, updates, by)
    with scratch_space(warehouse.spark) as materialize:
        updates, keys = materialize(updates), list(keys)
        delete_keys = (updates if delete_keys is None else delete_keys).select(keys)
        changed = (
            warehouse.read(existing)
            .join(delete_keys, keys, "semi")
            .unionByName(updates)
        )
        affected = [
            part
            for (part,) in changed.select(build_partition_name(by)).distinct().collect()
        ]
        unchanged = warehouse.read(existing.only(affected)).join(
            delete_keys, keys, "anti"
        )
        merged = unchanged.select(updates.columns).union(updates)
        return existing.without(affected).updated(warehouse.stage(name, merged, by))
