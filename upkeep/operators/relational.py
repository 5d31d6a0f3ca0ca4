"""General-purpose relational operators that handle data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from upkeep.functions.frames import union_all

SALT = "_salt"

_NUM_SALT_BUCKETS = 4_096
_MAX_IN_LIST_VALUES = 1_000


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        df.select(lit(name).alias(name_col), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def count_left_join_rows(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` after left-joining ``lookups``, a mapping of join key to table.

    Rows are pre-aggregated by key before each join to avoid skew from hot keys.
    """
    counts = df.withColumn("row_count", expr("1L"))
    join_keys = list(lookups)
    for index, (key, lookup) in enumerate(lookups.items()):
        counts = counts.groupBy(join_keys[index:]).agg(
            F.sum("row_count").alias("row_count")
        )
        counts = counts.join(lookup.select(key), key, "left")
    return counts.selectExpr("coalesce(sum(row_count), 0) AS row_count")


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup with one row per key, allowing skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if the join's partitioning is not
    shared with an upstream aggregation of the lookup or a downstream operation on the same keys.
    Joining on a struct of the keys prevents both. A small lookup is still broadcast once its size
    is known.
    """
    key_struct = struct(*join_keys)
    value_cols = [column for column in lookup.columns if column not in join_keys]
    keyed = lookup.dropna(subset=list(join_keys)).select(
        key_struct.alias("_lookup_key"), *value_cols
    )
    return df.join(keyed, key_struct == col("_lookup_key"), "left").drop("_lookup_key")


def semi_join(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` has a non-null value that also occurs in ``other``.

    Evaluates ``other`` eagerly. A small set of values becomes an IN filter that is pushed down to
    the scan of ``df``, avoiding a shuffle; a larger set falls back to a join.
    """
    distinct_keys = other.select(column).dropna().distinct()
    in_list = [
        value for (value,) in distinct_keys.limit(_MAX_IN_LIST_VALUES + 1).collect()
    ]
    if len(in_list) <= _MAX_IN_LIST_VALUES:
        return df.filter(col(column).isin(in_list))
    joined = join_lookup(df, distinct_keys.withColumn("_occurs", lit(True)), [column])
    return joined.filter("_occurs").drop("_occurs")


def first_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per
    input task.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def with_salt(df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a `SALT` column that spreads each key's rows evenly over a few thousand buckets.

    The salt is a hash of the unique column ``row_id_col``, so it also spreads exact duplicates and
    is deterministic across task retries.
    """
    return df.withColumn(SALT, pmod(F.hash(row_id_col), _NUM_SALT_BUCKETS))


def label_duplicates(
    df: DataFrame, key: str, order_by: Sequence[Column], label_col: str, label: str
) -> DataFrame:
    """Among rows with a null ``label_col``, set it to ``label`` on all but the first row per key.

    Every row is kept, so a rank limit cannot reduce skew. Instead, rows are ranked within each salt
    bucket, then the remaining unlabelled rows are ranked across buckets. ``df`` must be salted by
    `with_salt`, and ``order_by`` must leave no ties.
    """
    current_label = col(label_col)
    salt = col(SALT)
    sort_cols = [current_label.asc_nulls_first(), *order_by]
    for bucket in (salt, when(current_label.isNotNull(), salt)):
        is_duplicate = (
            row_number().over(Window.partitionBy(key, bucket).orderBy(*sort_cols)) > 1
        )
        df = df.withColumn(
            label_col, coalesce(current_label, when(is_duplicate, label))
        )
    return df


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank_no``.

    Each task keeps only its local top rows, so the unpartitioned window sees at most ``n`` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")
