"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from upkeep.sources.files import FileSystem, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def new_shared_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path that every executor can access."""
    sc = spark.sparkContext
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_path = tempfile.gettempdir()
    return f"{shared_path.rstrip('/')}/upkeep-{uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that scans those files.

    Unlike a checkpoint, the scan provides size statistics for join planning and supports column
    pruning.
    """
    spark = rows.sparkSession
    folder = folder or new_shared_temp_path(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function whose files are removed when the context exits."""
    folder = new_shared_temp_path(spark)
    try:
        yield lambda rows: materialize(rows, f"{folder}/{uuid4().hex}")
    finally:
        FileSystem(spark, folder).remove(folder)
