"""Bootstrap a warehouse from existing Parquet tables."""

from upkeep.schemas import RAW_TABLES, WATERMARKS
from upkeep.sources.files import FileSystem
from upkeep.sources.tables import dataset_path, load_dataset
from upkeep.sources.warehouse import Parts, Warehouse


def adopt_tables(warehouse: Warehouse, dataset_dir: str) -> None:
    """Register a dataset's raw tables in the warehouse. Its files are never copied or modified."""
    if existing_tables := [
        table.name for table in RAW_TABLES if warehouse.find(table.name)
    ]:
        raise ValueError(f"The warehouse already has {', '.join(existing_tables)}")
    fs = FileSystem(warehouse.spark, dataset_dir)
    entries = {
        table: fs.find(dataset_path(dataset_dir, table.name)) for table in RAW_TABLES
    }
    warehouse.publish(
        {
            table.name: Parts(table.stored_schema, {"adopted": entry.path})
            for table, entry in entries.items()
            if entry
        }
    )


def adopt_watermarks(warehouse: Warehouse, dataset_dir: str) -> None:
    """Import a dataset's watermarks, if any, so that incremental loads resume from them."""
    spark = warehouse.spark
    if FileSystem(spark, dataset_dir).find(dataset_path(dataset_dir, WATERMARKS)):
        watermarks = load_dataset(spark, dataset_dir)[WATERMARKS]
        staged_parts = warehouse.stage(
            WATERMARKS, watermarks, by="table_name", rebalance=False
        )
        warehouse.publish({WATERMARKS: staged_parts})
