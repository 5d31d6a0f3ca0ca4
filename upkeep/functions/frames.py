"""Helpers for building DataFrames and inspecting their schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names.

    A balanced union tree keeps query planning fast for tables with hundreds of partitions.
    """
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string with all columns nullable."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
