"""Export raw tables as CSV or JSON files that the loaders can read back.

The target folder contains only the current export. A new export is written to a staging folder and
moved into place once complete. Nothing is deleted: the previous export is archived in the hidden
folder ``_<target>.history`` next to the target.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from upkeep.schemas import RawTable
from upkeep.sources.feed_files import CSV_DIALECT
from upkeep.sources.files import FileSystem, literal_path

_ISO_UTC = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_OPTIONS = {
    "csv": {**CSV_DIALECT, **_ISO_UTC, "multiLine": "true", "enforceSchema": "false"},
    "json": {**_ISO_UTC, "ignoreNullFields": "false"},
}
_MARKER_FILE = "_EXPORT"

FORMATS = tuple(_OPTIONS)


def export_table(df: DataFrame, table: RawTable, target: str, file_format: str) -> str:
    """Export a table's source columns to the ``target`` folder and return its path.

    Raises:
        FileExistsError: If the folder contains files that are not a previous export.
    """
    fs = FileSystem(df.sparkSession, target)
    if not fs.find(f"{target}/{_MARKER_FILE}") and fs.is_occupied(target):
        raise FileExistsError(f"{target} holds something other than an export")
    parent, _, name = fs.qualify(target).rpartition("/")
    attempt_prefix = f"{parent}/_{name}.history/{uuid4().hex}"

    writer = df.selectExpr(*table.fields).write.options(**_OPTIONS[file_format])
    writer.save(f"{attempt_prefix}-draft", file_format)
    fs.create_text(f"{attempt_prefix}-draft/{_MARKER_FILE}", "")
    if fs.find(target):
        fs.move(target, f"{attempt_prefix}-replaced")
    fs.move(f"{attempt_prefix}-draft", target)
    return target


def read_export(
    spark: SparkSession, table: RawTable, target: str, file_format: str
) -> DataFrame:
    """Read the export in ``target``. Empty strings in CSV are read back as null."""
    if not FileSystem(spark, target).find(f"{target}/{_MARKER_FILE}"):
        raise FileNotFoundError(f"There is no finished export in {target}")
    reader = spark.read.schema(table.schema).options(
        **_OPTIONS[file_format], mode="FAILFAST"
    )
    return reader.load(literal_path(target), file_format)
