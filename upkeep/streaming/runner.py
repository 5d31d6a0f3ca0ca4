"""Write streams to warehouse tables with exactly-once semantics.

Spark may replay a micro-batch after a failure. Each batch ID is therefore committed atomically with
the rows that the batch changed, and batches that are already committed are skipped.
"""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from upkeep.functions.frames import create_literal_df, get_schema_ddl
from upkeep.schemas import RawTable
from upkeep.sources.files import FILES_PER_BATCH, literal_path, watch_files
from upkeep.sources.warehouse import Parts, Warehouse

# Takes a micro-batch and its ID, stages the changes and returns the new state of each table.
BatchWriter = Callable[[DataFrame, int], Mapping[str, Parts]]

# PySpark initializes its callbacks on the first foreachBatch call, which is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def read_table_stream(
    spark: SparkSession,
    path: str,
    table: RawTable,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a stream from the Parquet files arriving under ``path``."""
    reader = watch_files(spark, files_per_batch).schema(table.stored_schema)
    return reader.parquet(literal_path(path), recursiveFileLookup=True)


def run_available_now(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all new data since the named checkpoint with at-least-once semantics, then stop.

    The checkpoint is stored in the warehouse because it is only valid together with its tables.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}")
        .trigger(availableNow=True)
    )
    with _REGISTRATION_LOCK:
        writer = writer.foreachBatch(process_batch)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_exactly_once(
    warehouse: Warehouse,
    table_name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Call `run_available_now` with idempotent commits for exactly-once semantics.

    ``table_name`` must be one of the tables that ``write_batch`` returns.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_parts = warehouse.find(table_name)
        if existing_parts and existing_parts.progress["batch"] >= batch_id:
            # Spark saves a batch's aggregation state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        tables = write_batch(batch_df, batch_id)
        warehouse.publish(
            {**tables, table_name: tables[table_name].noting({"batch": batch_id})}
        )

    run_available_now(warehouse, table_name, stream, commit_batch, output_mode)
    if warehouse.find(table_name) is None:
        # No data has arrived yet. Create the tables with an empty batch that precedes batch 0.
        commit_batch(create_literal_df(warehouse.spark, [], get_schema_ddl(stream)), -1)
