"""Detect landed files that a job has not ingested yet.

Each job keeps a manifest per feed: a table with the path, size, modification time and content
digest of every ingested file. Deliveries whose file metadata all matches the manifest are not read.
The rest are compared by digest, so a file that was only touched, renamed or resent is not new.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when, zeroifnull

from upkeep.schemas import RawTable
from upkeep.sources.feed_files import FILE_METADATA_COLUMNS, list_files
from upkeep.sources.landing import (
    Delivery,
    InspectedFiles,
    delivery_of_file,
    inspect_deliveries,
)
from upkeep.sources.warehouse import Parts, Warehouse

# A manifest has one partition per dated directory, plus this one for the file overwritten in place.
_LOOSE = "loose"


class Arrivals:
    """The new files in a set of deliveries, which are inspected eagerly on construction.

    Attributes:
        names: The deliveries with new files, oldest first, stopping before the ``error``, if any.
        resent: The deliveries whose files changed only in path or modification time.
        error: The error for the first delivery that is missing a required column.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        table: RawTable,
        deliveries: Sequence[Delivery],
    ):
        self._warehouse = warehouse
        self._table = table
        self._register = f"{job}_files_{table.feed}"
        self._taken = warehouse.find(self._register) or Parts("")
        self._changed = {
            delivery.name: delivery for delivery in self._find_changed(deliveries)
        }
        self.names = []
        self.resent = set()
        self.error = None
        if self._changed:
            self._inventory = warehouse.stage(
                self._register, self._marked_inventory(), by="place", rebalance=False
            )
            self._files = self._inspected(col("is_new"))
            self.error = error = self._files.first_missing(table.required)
            self.names = [
                n for n in self._files.names() if not error or n < error.delivery
            ]
            self.resent = self._changed.keys() - set(self._files.names())

    def records(
        self, names: Collection[str], read_in_full: Collection[str] = ()
    ) -> DataFrame:
        """Read the named deliveries' new files, or all files for those in ``read_in_full``."""
        if set(read_in_full).isdisjoint(names):
            return self._files.records(names)
        return self._inspected(
            col("is_new") | col("delivery").isin(*read_in_full)
        ).records(names)

    def registration(self, *names: str) -> dict[str, Parts]:
        """Return manifest partitions to publish with the results to mark deliveries as ingested."""
        return {self._register: self._inventory_of(names)}

    def count_new(self, name: str) -> int:
        """Count the new files in a delivery."""
        return self._files.counts[name]

    def count_unchanged(self, name: str) -> int:
        """Count the files in a delivery that were already ingested with the same content."""
        return (
            self._warehouse.read(self._inventory_of([name]))
            .filter("NOT is_new")
            .count()
        )

    def _find_changed(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        known = [
            delivery
            for delivery in deliveries
            if _delivery_location(delivery) in self._taken.folders
        ]
        unchanged = {delivery.name for delivery in known}
        if known:
            files_df = list_files(
                self._warehouse.spark, [delivery.path for delivery in known]
            )
            manifest_df = self._warehouse.read(
                self._taken.only(set(map(_delivery_location, known)))
            )
            unmatched_df = files_df.join(manifest_df, FILE_METADATA_COLUMNS, "anti")
            changed = (
                unmatched_df.select(delivery_of_file(self._table, known))
                .distinct()
                .collect()
            )
            unchanged -= {name for (name,) in changed}
        return [delivery for delivery in deliveries if delivery.name not in unchanged]

    def _marked_inventory(self) -> DataFrame:
        """Set ``is_new`` on files beyond the count already ingested per location and digest."""
        deliveries = list(self._changed.values())
        is_single_file = col("delivery").isin(
            [d.name for d in deliveries if not d.is_folder]
        )
        files_df = inspect_deliveries(
            self._warehouse.spark, self._table, deliveries
        ).withColumn("place", when(is_single_file, _LOOSE).otherwise(col("delivery")))
        manifest = self._taken.only(set(map(_delivery_location, deliveries)))
        if not manifest.folders:
            return files_df.withColumn("is_new", lit(True))
        join_keys = ["place", "digest"]
        row_num = row_number().over(Window.partitionBy(join_keys).orderBy("file_path"))
        joined_df = files_df.join(
            self._warehouse.read(manifest).groupBy(join_keys).count(), join_keys, "left"
        )
        return joined_df.select(
            *files_df.columns, (row_num > zeroifnull("count")).alias("is_new")
        )

    def _inventory_of(self, names: Collection[str]) -> Parts:
        return self._inventory.only(
            [_delivery_location(self._changed[name]) for name in names]
        )

    def _inspected(self, file_filter: Column) -> InspectedFiles:
        inventory_df = self._warehouse.read(self._inventory)
        return InspectedFiles(
            self._table, list(self._changed.values()), inventory_df, file_filter
        )


@contextmanager
def new_files(
    warehouse: Warehouse, job: str, table: RawTable, deliveries: Sequence[Delivery]
) -> Iterator[Arrivals]:
    """Yield the valid `Arrivals` for a job to ingest, then raise any missing-column error."""
    arrivals = Arrivals(warehouse, job, table, deliveries)
    if arrivals.resent:
        warehouse.publish_parts(arrivals.registration(*arrivals.resent))
    yield arrivals
    if arrivals.error:
        raise arrivals.error


def _delivery_location(delivery: Delivery) -> str:
    return delivery.name if delivery.is_folder else _LOOSE
