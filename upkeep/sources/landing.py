"""Access to the landing folder, where feed files arrive.

A delivery is either a date partition folder with any number of files::

    <landing>/fault_codes/delivered_on=2025-02-10/*.csv

or a standalone file that the supplier overwrites in place, dated by its modification time::

    <landing>/fault_codes.csv

The driver tracks only deliveries and their few distinct layouts. Per-file work runs on executors.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, substring_index, when

from upkeep.functions.frames import create_literal_df, union_all
from upkeep.schemas import RawTable
from upkeep.sources.feed_files import (
    FileLayout,
    feed_writer,
    inspect_files,
    read_records,
    record_schema,
)
from upkeep.sources.files import FileSystem, base_name, literal_path, watch_files
from upkeep.sources.scratch import Materializer, materialize

_DATE_PARTITION_PREFIX = "delivered_on="
_MAX_BROADCAST_FILES = 200_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True, order=True)
class Delivery:
    """Files that arrived together. ``name`` begins with their date and sorts by arrival."""

    name: str
    path: str
    is_folder: bool


class MissingColumnError(ValueError):
    """Raised when a header in a delivery is missing a column required to validate its records."""

    def __init__(self, table: RawTable, delivery: str, column: str):
        super().__init__(
            f"Feed {table.feed}, delivery {delivery}: a header has no column {column}"
        )
        self.delivery, self.column = delivery, column


def delivery_date(name: str) -> date:
    """Parse the date from a delivery name."""
    return date.fromisoformat(name.partition("T")[0])


def list_deliveries(
    spark: SparkSession, landing_path: str, table: RawTable
) -> list[Delivery]:
    """List a feed's deliveries, oldest first."""
    fs = FileSystem(spark, landing_path)
    if not fs.find(landing_path):
        raise FileNotFoundError(f"There is no landing folder {landing_path}")
    deliveries = [
        Delivery(
            base_name(path).removeprefix(_DATE_PARTITION_PREFIX), path, is_folder=True
        )
        for path in fs.children(f"{landing_path}/{table.feed}")
        if base_name(path).startswith(_DATE_PARTITION_PREFIX)
    ]
    if standalone_file := fs.find(f"{landing_path}/{table.loose_file}"):
        modified_at = datetime.fromtimestamp(
            standalone_file.modified / 1000, timezone.utc
        )
        deliveries.append(
            Delivery(
                f"{modified_at:%Y-%m-%dT%H%M%S.%f}",
                standalone_file.path,
                is_folder=False,
            )
        )
    return sorted(deliveries)


def delivery_of_file(table: RawTable, deliveries: Sequence[Delivery] = ()) -> Column:
    """Derive the delivery name from the date partition in ``file_path``.

    Paths outside a date partition use the name of the standalone file's delivery.
    """
    prefix = f"/{table.feed}/{_DATE_PARTITION_PREFIX}"
    path = col("file_path")
    standalone_name = next(
        (delivery.name for delivery in deliveries if not delivery.is_folder), None
    )
    partition_value = substring_index(substring_index(path, prefix, -1), "/", 1)
    return (
        when(path.contains(prefix), partition_value)
        .otherwise(standalone_name)
        .alias("delivery")
    )


def inspect_deliveries(
    spark: SparkSession, table: RawTable, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Run `inspect_files` on one or more deliveries and add each file's ``delivery`` name."""
    inventory_df = inspect_files(
        spark, table, [delivery.path for delivery in deliveries]
    )
    return inventory_df.select("*", delivery_of_file(table, deliveries))


class InspectedFiles:
    """Reader for the files matching ``file_filter`` in a materialized `inspect_deliveries` result.

    Attributes:
        counts: The number of selected files in each delivery.
    """

    def __init__(
        self,
        table: RawTable,
        deliveries: Sequence[Delivery],
        inventory_df: DataFrame,
        file_filter: Column,
    ):
        self._table = table
        self._deliveries = deliveries
        self._wanted = inventory_df.filter(file_filter)
        layout_counts = (
            self._wanted.groupBy("delivery", "header", "spans_lines").count().collect()
        )
        self.counts = Counter()
        self._layouts = {
            name: [] for name in sorted(name for name, *_ in layout_counts)
        }
        for name, header, spans_lines, file_count in layout_counts:
            self.counts[name] += file_count
            if header is not None:
                self._layouts[name].append(FileLayout(header, spans_lines))

    def names(self) -> list[str]:
        """Return the names of deliveries with selected files, oldest first."""
        return list(self._layouts)

    def first_missing(self, columns: Sequence[str]) -> MissingColumnError | None:
        """Return an error for the oldest delivery with a header missing a column, or None."""
        errors = (
            MissingColumnError(self._table, name, column)
            for name, layouts in self._layouts.items()
            for column in columns
            if any(column not in layout.columns for layout in layouts)
        )
        return None if self._table.is_json else next(errors, None)

    def records(self, delivery_names: Collection[str]) -> DataFrame:
        """Read the given deliveries' selected files into `record_schema`, one scan per layout."""
        spark = self._wanted.sparkSession
        table = self._table
        deliveries_by_layout = defaultdict(list)
        for delivery in self._deliveries:
            for layout in (
                self._layouts[delivery.name] if delivery.name in delivery_names else ()
            ):
                deliveries_by_layout[layout].append(delivery)

        def scan_files(layout: FileLayout, deliveries: list[Delivery]) -> DataFrame:
            same_header_df = self._wanted.filter(col("header") == layout.header)
            files_df = same_header_df.filter(
                col("spans_lines") == layout.spans_lines
            ).select("file_path")
            if self.counts.total() <= _MAX_BROADCAST_FILES:
                files_df = broadcast(files_df)
            paths = [delivery.path for delivery in deliveries]
            return read_records(
                table, paths, files_df, layout, delivery_of_file(table, deliveries)
            )

        if not deliveries_by_layout:
            return create_literal_df(spark, [], record_schema(table))
        return union_all(scan_files(*group) for group in deliveries_by_layout.items())


def read_feed(
    spark: SparkSession,
    landing_path: str,
    table: RawTable,
    strict: bool = False,
    store: Materializer = materialize,
) -> DataFrame:
    """Read all of a feed's deliveries into `record_schema`. ``store`` materializes the inventory.

    Raises:
        MissingColumnError: If a header is missing the key column or, with ``strict``, any required
            column. ``strict`` must be set if the records will be persisted. Other missing columns
            are read as null.
    """
    if not (deliveries := list_deliveries(spark, landing_path, table)):
        return create_literal_df(spark, [], record_schema(table))
    inventory_df = store(inspect_deliveries(spark, table, deliveries))
    files = InspectedFiles(table, deliveries, inventory_df, lit(True))
    if error := files.first_missing(table.required if strict else [table.key]):
        raise error
    return files.records(files.names())


def watch_feed(
    spark: SparkSession, landing_path: str, table: RawTable, files_per_batch: int
) -> DataFrame:
    """Stream the ``delivery`` name of each new file in a feed's date partitions."""
    reader = (
        watch_files(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(
        f"{literal_path(landing_path)}/{table.feed}/{_DATE_PARTITION_PREFIX}*",
        recursiveFileLookup=True,
    )
    return files_df.select("_metadata.file_path").select(delivery_of_file(table))


def land_records(raw_df: DataFrame, landing_path: str, table: RawTable) -> None:
    """Append archived records to the feed's landing folder, partitioned by ``delivered_on``."""
    writer = feed_writer(raw_df, table)
    writer.save(
        f"{landing_path}/{table.feed}", mode="append", partitionBy="delivered_on"
    )
