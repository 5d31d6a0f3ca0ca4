"""Incremental streaming ingestion of files from the landing zone.

Each micro-batch of files is read with its feed's declared schema and loaded. The loader registers a
file in the same commit as its rows, so replaying a batch is idempotent.

Validating a record depends on the rest of its delivery, whose files may still be arriving. Until a
later delivery is loaded, the latest one is therefore fully revalidated whenever it gains a file.
The resulting tables match the batch load, however deliveries are split across files and runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.plans.incremental import TableLoader, load_report
from upkeep.schemas import RAW_TABLES
from upkeep.session import run_in_parallel
from upkeep.sources.files import FILES_PER_BATCH
from upkeep.sources.landing import Delivery, list_deliveries, watch_feed
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming.runner import run_available_now


def ingest_new_files(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest unprocessed files from all feeds and return the `load_report`."""
    loaders = [TableLoader(warehouse, table, run_time) for table in RAW_TABLES]
    run_in_parallel(
        warehouse.spark,
        lambda loader: ingest_feed(loader, landing, files_per_batch),
        loaders,
    )
    return load_report(warehouse)


def ingest_feed(
    loader: TableLoader, landing: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Ingest a feed's unprocessed files. Only a new path in a dated directory triggers a batch."""
    spark = loader.warehouse.spark
    table = loader.table

    def list_dated_deliveries() -> list[Delivery]:
        return [d for d in list_deliveries(spark, landing, table) if d.is_folder]

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Spark orders files by modification time, but older deliveries must be loaded first.
        latest_delivery = batch_df.select(F.max("delivery")).first()[0] or ""
        loader.load(
            [d for d in list_dated_deliveries() if d.name <= latest_delivery],
            reopen_newest=True,
        )

    if list_dated_deliveries():
        file_stream = watch_feed(spark, landing, table, files_per_batch)
        run_available_now(
            loader.warehouse, f"ingest_{table.feed}", file_stream, load_batch
        )
