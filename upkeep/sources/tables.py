"""Read access to a set of tables by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upkeep.schemas import DECLARED_SCHEMAS, RAW_TABLES, RawTable
from upkeep.sources.files import literal_path


class LazyTables(dict[str, DataFrame]):
    """DataFrames keyed by table name. Loading and file listing are deferred until first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = loader

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


def landing_table(table: RawTable) -> str:
    """Return the name of the table that archives a feed's raw records with ``delivered_on``."""
    return f"landing_{table.feed}"


def corrected_table(table: RawTable) -> str:
    """Return the name of the table that archives a feed's corrections with ``delivered_on``."""
    return f"corrected_{table.feed}"


def dataset_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table in a dataset."""
    return f"{folder}/{name}.parquet"


def load_dataset(spark: SparkSession, folder: str) -> LazyTables:
    """Lazily load a dataset: a read-only folder with one ``<table>.parquet`` per table."""
    schemas = dict(DECLARED_SCHEMAS)
    for table in RAW_TABLES:
        string_fields = [
            f"{name} string"
            for name in (["payload"] if table.is_json else table.fields)
        ]
        archive_schema = ", ".join([*string_fields, "delivered_on date"])
        schemas[landing_table(table)] = schemas[corrected_table(table)] = archive_schema

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(
            literal_path(dataset_path(folder, name))
        )

    return LazyTables(read_table)
