"""Sandbox for running jobs against a dataset without modifying it."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from upkeep.plans.adopt import adopt_tables, adopt_watermarks
from upkeep.plans.layers import with_models
from upkeep.schemas import RawTable
from upkeep.session import run_in_parallel
from upkeep.sources.database import Database, embedded_database
from upkeep.sources.files import FileSystem, base_name
from upkeep.sources.landing import land_records
from upkeep.sources.scratch import new_shared_temp_path
from upkeep.sources.tables import (
    LazyTables,
    corrected_table,
    landing_table,
    load_dataset,
)
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming.runner import read_table_stream

# Session config key for the JDBC URL of a database whose tables a sandbox may overwrite.
DATABASE_SETTING = "spark.upkeep.sandbox.jdbcUrl"

_WAVES = 3


def dataset_models(spark: SparkSession, dataset: str) -> LazyTables:
    """Return a dataset's tables and the layered models derived from them."""
    return with_models(load_dataset(spark, dataset))


class Sandbox:
    """An isolated warehouse and landing directory under the cluster's shared directory.

    Unless ``empty`` is set, the warehouse is seeded with the dataset's raw tables. Results are read
    from the sandbox lazily, so, like a checkpoint, it is not cleaned up.
    """

    def __init__(self, spark: SparkSession, dataset: str, empty: bool = False):
        self.spark = spark
        self.folder = new_shared_temp_path(spark)
        self.landing = f"{self.folder}/landing"
        self.corrections = f"{self.folder}/corrections"
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")
        self._dataset = dataset
        self._tables = load_dataset(spark, dataset)
        self._files = FileSystem(spark, self.folder)
        if not empty:
            adopt_tables(self.warehouse, dataset)

    def resume_marks(self) -> "Sandbox":
        """Resume from the dataset's high-water marks."""
        adopt_watermarks(self.warehouse, self._dataset)
        return self

    def land(self, *tables: RawTable) -> "Sandbox":
        """Write all archived deliveries for the given tables to the landing directory."""
        self._write_deliveries(tables, self.landing)
        return self

    def land_corrections(self, *tables: RawTable) -> "Sandbox":
        """Write all archived corrections for the given tables to the corrections directory."""
        self._write_deliveries(tables, self.corrections, corrected_table)
        return self

    def land_day_by_day(self, table: RawTable) -> Iterator[str]:
        """Move a feed's deliveries into the landing directory one at a time, yielding each name."""
        pending_dir = f"{self.folder}/waiting"
        self._write_deliveries([table], pending_dir)
        for delivery in self._files.children(f"{pending_dir}/{table.feed}"):
            self._files.move(
                delivery, f"{self.landing}/{table.feed}/{base_name(delivery)}"
            )
            yield base_name(delivery)

    def replay(self, *tables: RawTable) -> Iterator[list[DataFrame]]:
        """Replay raw tables in batches ordered by load time, yielding the streams after each."""
        run_in_parallel(self.spark, self._write_waves, tables)
        source_dirs = {table: f"{self.folder}/arrived/{table.name}" for table in tables}
        for batch in range(_WAVES):
            for table, path in source_dirs.items():
                self._files.make_folder(path)
                if batch_dir := self._files.find(
                    f"{self.folder}/waves/{table.name}/wave={batch}"
                ):
                    self._files.move(batch_dir.path, f"{path}/{batch}")
            yield [
                read_table_stream(self.spark, path, table)
                for table, path in source_dirs.items()
            ]

    def database(self) -> Database:
        """Return the database configured by `DATABASE_SETTING`, or a new embedded one if unset."""
        url = self.spark.conf.get(DATABASE_SETTING, None)
        return (
            Database(url)
            if url
            else embedded_database(self.spark, f"{self.folder}/database")
        )

    def _write_deliveries(
        self,
        tables: Sequence[RawTable],
        target_dir: str,
        get_archive_name: Callable[[RawTable], str] = landing_table,
    ) -> None:
        def write_feed(table: RawTable) -> None:
            land_records(self._tables[get_archive_name(table)], target_dir, table)

        run_in_parallel(self.spark, write_feed, tables)

    def _write_waves(self, table: RawTable) -> None:
        """Split a table into roughly equal batches by load time, breaking ties by key hash."""
        sort_key = f"coalesce(unix_seconds(loaded_at), 0) + pmod(hash({table.key}), 1024) / 1024"
        df = self._tables[table.name].withColumn("place", expr(sort_key))
        quantiles = [batch / _WAVES for batch in range(1, _WAVES)]
        bounds_df = df.select(percentile_approx("place", quantiles, 100))
        batch_expr = " + ".join(
            f"int(place > cuts[{index}])" for index in range(len(quantiles))
        )
        batched_df = df.withColumn("cuts", bounds_df.scalar()).withColumn(
            "wave", expr(batch_expr)
        )
        batched_df.drop("place", "cuts").write.parquet(
            f"{self.folder}/waves/{table.name}", partitionBy="wave"
        )
