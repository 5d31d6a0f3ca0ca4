"""Incremental load: append each delivery's new records to the raw tables.

A delivery's new files are validated against the entire stored table and the watermark from before
that delivery. Adding or rewriting a file in an old delivery therefore inserts only the new IDs and
changes nothing else.

Each batch is published in three steps: dead letters, then rows (which marks the files as loaded),
then the table's watermark. If a load fails after the first step, a retry overwrites the dead
letters with identical ones. If it fails after the second, a retry only publishes the watermark.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from upkeep.functions.dates import epoch_micros, timestamp_literal
from upkeep.functions.frames import create_literal_df, union_all
from upkeep.operators.admission import (
    INSERTED,
    KNOWN_ID,
    LATE,
    classify_incremental_load,
    is_rejection,
    lookup_by_delivery,
    with_audit_columns,
)
from upkeep.schemas import (
    DEAD_LETTERS,
    DECLARED_SCHEMAS,
    LOAD_LOG,
    RAW_TABLES,
    SKIPPED,
    WATERMARKS,
    RawTable,
)
from upkeep.session import run_in_parallel
from upkeep.sources.arrivals import Arrivals, new_files
from upkeep.sources.landing import Delivery, delivery_date, list_deliveries
from upkeep.sources.scratch import scratch_space
from upkeep.sources.tables import LazyTables
from upkeep.sources.warehouse import Parts, Warehouse

log = logging.getLogger(__name__)

# The watermark for a table that has never been loaded, and the time of the daily run.
INITIAL_WATERMARK = datetime(2000, 1, 1, tzinfo=timezone.utc)
SCHEDULED_AT = time(6, tzinfo=timezone.utc)

DEAD_LETTERS_STORED = "dead letters stored"
ROWS_STORED = "rows stored"
WATERMARK_STORED = "mark stored"

_ROWS = "rows"
_DELIVERED = "delivered"

# Maximum number of deliveries to write without a shuffle that groups records by delivery.
_FEW_DELIVERIES = 7

StepListener = Callable[[RawTable, str, str], None]


def log_step(table: RawTable, delivery: str, step: str) -> None:
    """Log a completed load step."""
    log.info("%s, delivery %s: %s", table.name, delivery, step)


def scheduled_run_time(delivery: str) -> datetime:
    """Return the time of the scheduled daily run on the delivery date."""
    return datetime.combine(delivery_date(delivery), SCHEDULED_AT)


def insert_log_table(table: RawTable) -> str:
    """Return the name of the insert log table, which shares its data files with the raw table."""
    return f"inserted_{table.feed}"


@dataclass(frozen=True)
class _FileBatch:
    """Files from one delivery that are loaded together. Timestamps are in epoch microseconds.

    Attributes:
        number: Zero-based index of this batch within the delivery.
        is_whole: Whether this batch includes and replaces the delivery's earlier batches.
        files: Cumulative number of files in this batch and the earlier ones.
    """

    delivery: str
    number: int
    is_whole: bool
    files: int
    events: int
    run_time: int
    mark_before: int
    mark_after: int

    def notes(self) -> dict[str, int]:
        """Return the progress metadata to store for the delivery once this batch is loaded."""
        watermarks = {"mark_before": self.mark_before, "mark_after": self.mark_after}
        return {"lots": self.number + 1, "files": self.files, **watermarks}

    def part(self, prefix: str) -> str:
        return f"{prefix}/{self.delivery}/{self.number}"

    def earlier_parts(self, prefix: str) -> list[str]:
        return [f"{prefix}/{self.delivery}/{number}" for number in range(self.number)]

    def replaced_parts(self, prefix: str) -> list[str]:
        return [
            *(self.earlier_parts(prefix) if self.is_whole else ()),
            self.part(prefix),
        ]


@dataclass(frozen=True)
class TableLoader:
    """Incremental loader for one raw table. All state is stored in the warehouse.

    Attributes:
        run_time: Audit timestamp for rows, dead letters and watermarks. Defaults to the scheduled
            run time on each delivery's date, so a backfill gives the same result as daily runs.
        first_mark: Initial watermark for a table that has none yet. Older events count as late.
        large_from: Minimum event count at which IDs are pre-filtered before joining to history.
        on_step: Callback invoked after each step is published.
    """

    warehouse: Warehouse
    table: RawTable
    run_time: datetime | None = None
    first_mark: datetime = INITIAL_WATERMARK
    large_from: int = 500_000
    on_step: StepListener = log_step

    def load_landed(self, landing: str) -> None:
        """Load new and changed files from a landing folder."""
        self.load(list_deliveries(self.warehouse.spark, landing, self.table))

    def load(self, deliveries: Sequence[Delivery], reopen_newest: bool = False) -> None:
        """Load new and changed files from the given deliveries.

        Args:
            reopen_newest: If the latest loaded delivery has new files, reprocess it in full so
                that its new and earlier records are deduplicated together. This is the only case
                in which a stored row can change.

        Raises:
            MissingColumnError: If a header lacks a required column. Earlier deliveries are loaded,
                but nothing is loaded from the invalid delivery or any later one.
        """
        self._publish_due_mark()
        with new_files(self.warehouse, "load", self.table, deliveries) as arrivals:
            if not arrivals.names:
                return
            loaded = self._loaded_deliveries()
            file_counts = {
                name: loaded[name]["files"] for name in arrivals.names if name in loaded
            }
            rewritten = [
                name
                for name in file_counts
                if arrivals.count_unchanged(name) < file_counts[name]
            ]
            reopened = (
                {max(loaded)} - set(rewritten) if reopen_newest and loaded else set()
            )
            with scratch_space(self.warehouse.spark) as materialize:
                records = arrivals.records(arrivals.names, reopened)
                records = materialize(self._without_letters(records, rewritten))
                self._load_lots(
                    records, self._lots(records, arrivals, reopened), arrivals
                )

    def _load_lots(
        self, records: DataFrame, batches: Sequence[_FileBatch], arrivals: Arrivals
    ) -> None:
        table = self.table
        replaced = [
            part for batch in batches for part in batch.replaced_parts(_DELIVERED)
        ]
        retained = self.warehouse.parts(table.name).without(replaced)

        routed = Parts(table.stored_schema)
        for group in (
            [[batch] for batch in batches] if table.alternate_key else [batches]
        ):
            existing = retained.updated(
                routed.under(_ROWS, table.stored_schema).prefixed(_DELIVERED)
            )
            routed = routed.updated(self._route(records, existing, group))

        load_logs = self._receipts(routed, batches)
        for batch in batches:
            log_folder = load_logs.folders[batch.delivery]
            self._publish(
                batch, routed, log_folder, arrivals.registration(batch.delivery)
            )

    def _loaded_deliveries(self) -> dict[str, Mapping]:
        """Return the progress metadata (`_FileBatch.notes`) for each loaded delivery."""
        prefix = f"{self.table.name}/"
        progress = self.warehouse.parts(LOAD_LOG).progress
        return {
            key.removeprefix(prefix): progress[key]
            for key in progress
            if key.startswith(prefix)
        }

    def _without_letters(
        self, records: DataFrame, rewritten: Sequence[str]
    ) -> DataFrame:
        """Drop records in a rewritten delivery that duplicate its existing dead letters."""
        if not rewritten:
            return records
        key_schema = "delivery string, record_data string"
        dead_letters = self.warehouse.parts(DEAD_LETTERS).under(
            self.table.name, key_schema
        )
        matching = dead_letters.only(
            [part for part in dead_letters.folders if part.split("/")[0] in rewritten]
        )
        return records.join(
            self.warehouse.read(matching), ["delivery", "record_data"], "anti"
        )

    def _lots(
        self, records: DataFrame, arrivals: Arrivals, reopened: Collection[str]
    ) -> list[_FileBatch]:
        """Build one batch per delivery, carrying the watermark forward.

        The watermark never decreases, and rejected records also advance it.
        """
        has_event_time = bool(self.table.event_time)
        loaded = self._loaded_deliveries()
        batches = []
        watermark, event_stats = (
            (self._stored_mark(), self._events(records)) if has_event_time else (0, {})
        )
        for name in arrivals.names:
            run_micros = epoch_micros(self.run_time or scheduled_run_time(name))
            progress = loaded.get(
                name, dict(lots=0, files=0, mark_before=watermark, mark_after=watermark)
            )
            event_count, max_event_time = event_stats.get(
                name, (0, progress["mark_after"])
            )
            # Records without an event-time column are never late; the watermark is the load time.
            new_watermark = (
                max(progress["mark_after"], max_event_time)
                if has_event_time
                else run_micros
            )
            batches.append(
                _FileBatch(
                    delivery=name,
                    number=progress["lots"],
                    is_whole=name in reopened,
                    files=progress["files"] + arrivals.count_new(name),
                    events=event_count,
                    run_time=run_micros,
                    mark_before=progress["mark_before"],
                    mark_after=new_watermark,
                )
            )
            watermark = max(watermark, new_watermark)
        return batches

    def _mark_row(self) -> DataFrame:
        return self.warehouse.read(
            self.warehouse.parts(WATERMARKS).only([self.table.name])
        )

    def _stored_mark(self) -> int:
        row = self._mark_row().select(unix_micros("last_loaded_at")).first()
        return row[0] if row else epoch_micros(self.first_mark)

    def _events(self, records: DataFrame) -> dict[str, tuple[int, int]]:
        """Return the count and latest timestamp of each delivery's readable events."""
        event_time = unix_micros(self.table.event_time)
        events = records.filter(col("is_readable") & event_time.isNotNull())
        stats = (
            events.groupBy("delivery").agg(F.count("*"), F.max(event_time)).collect()
        )
        return {name: (count, max_event_time) for name, count, max_event_time in stats}

    def _route(
        self, records: DataFrame, existing: Parts, batches: Sequence[_FileBatch]
    ) -> Parts:
        """Classify the batches' records and stage them as ``<destination>/<delivery>``."""
        warehouse, table = self.warehouse, self.table
        watermarks = {batch.delivery: batch.mark_before for batch in batches}
        run_time = lookup_by_delivery(
            {batch.delivery: batch.run_time for batch in batches}
        )
        is_large = sum(batch.events for batch in batches) >= self.large_from
        destination = (
            when(col("reason") == INSERTED, _ROWS)
            .when(is_rejection("reason"), DEAD_LETTERS)
            .otherwise(SKIPPED)
        )

        with scratch_space(warehouse.spark) as materialize:
            classified = classify_incremental_load(
                records.filter(col("delivery").isin(*watermarks)),
                table,
                warehouse.read(existing),
                watermarks,
                materialize if is_large else None,
            )
            return warehouse.stage(
                table.name,
                with_audit_columns(classified, table, timestamp_micros(run_time)),
                by=concat_ws("/", destination, "delivery"),
                rebalance=len(batches) > _FEW_DELIVERIES,
            )

    def _receipts(self, routed: Parts, batches: Sequence[_FileBatch]) -> Parts:
        """Stage one load log row per delivery, counting outcomes across all its batches."""
        name = self.table.name
        prefixes = {
            DEAD_LETTERS: name,
            SKIPPED: name,
            insert_log_table(self.table): _DELIVERED,
        }
        for batch in (
            batch for batch in batches if batch.number and not batch.is_whole
        ):
            for target, prefix in prefixes.items():
                earlier = self.warehouse.parts(target).only(batch.earlier_parts(prefix))
                routed = routed.updated(earlier.prefixed(target))
        batch_metadata = create_literal_df(
            self.warehouse.spark,
            [(batch.delivery, batch.mark_after, batch.run_time) for batch in batches],
            "delivery string, mark bigint, run_time bigint",
        )
        load_logs = (
            self.warehouse.read(routed.read_as("delivery string, reason string"))
            .unionByName(batch_metadata, allowMissingColumns=True)
            .groupBy("delivery")
            .agg(
                expr(f"'{self.table.name}' AS table_name"),
                expr("CAST(left(delivery, 10) AS date) AS delivered_on"),
                expr("count(reason) AS rows_read"),
                expr(f"count_if(reason = '{INSERTED}') AS rows_loaded"),
                expr(f"count_if(reason = '{LATE}') AS rows_late"),
                expr(f"count_if(reason = '{KNOWN_ID}') AS rows_known"),
                count_if(is_rejection("reason")).alias("rows_rejected"),
                expr("timestamp_micros(max(mark)) AS last_loaded_at"),
                expr("timestamp_micros(max(run_time)) AS updated_at"),
            )
        )
        return self.warehouse.stage(LOAD_LOG, load_logs, by="delivery", rebalance=False)

    def _publish(
        self,
        batch: _FileBatch,
        routed: Parts,
        log_folder: str,
        files: Mapping[str, Parts],
    ) -> None:
        warehouse, table = self.warehouse, self.table

        def get_staged_parts(destination: str, prefix: str, schema: str) -> Parts:
            folder = routed.folders.get(f"{destination}/{batch.delivery}")
            return Parts(schema, {batch.part(prefix): folder} if folder else {})

        targets = (DEAD_LETTERS, SKIPPED)
        excluded = {
            name: get_staged_parts(name, table.name, DECLARED_SCHEMAS[name])
            for name in targets
        }
        warehouse.publish_parts(excluded, drop=batch.replaced_parts(table.name))
        self.on_step(table, batch.delivery, DEAD_LETTERS_STORED)

        log_key = f"{table.name}/{batch.delivery}"
        progress = batch.notes()
        warehouse.publish_parts(
            {
                table.name: get_staged_parts(_ROWS, _DELIVERED, table.stored_schema),
                insert_log_table(table): get_staged_parts(
                    _ROWS, _DELIVERED, f"{table.schema}, delivered_on date"
                ),
                LOAD_LOG: Parts(
                    DECLARED_SCHEMAS[LOAD_LOG],
                    {log_key: log_folder},
                    {log_key: progress},
                ),
                WATERMARKS: Parts(
                    DECLARED_SCHEMAS[WATERMARKS], {}, self._due_mark(batch, log_folder)
                ),
                **files,
            },
            drop=batch.replaced_parts(_DELIVERED),
        )
        self.on_step(table, batch.delivery, ROWS_STORED)

        self._publish_due_mark()
        self.on_step(table, batch.delivery, WATERMARK_STORED)

    def _due_mark(self, batch: _FileBatch, log_folder: str) -> dict[str, str]:
        """Map the table name to the folder of its pending watermark row, if the batch has one.

        That row is the latest delivery's load log entry. An older delivery can only advance the
        watermark value in it.
        """
        if batch.delivery >= max(self._loaded_deliveries(), default=""):
            return {self.table.name: log_folder}
        if batch.mark_after <= self._stored_mark():
            return {}
        watermark = lit(batch.mark_after)
        updated_row = self._mark_row().withColumn(
            "last_loaded_at", timestamp_micros(watermark)
        )
        (folder,) = self.warehouse.stage(WATERMARKS, updated_row).folders.values()
        return {self.table.name: folder}

    def _publish_due_mark(self) -> None:
        watermarks = self.warehouse.parts(WATERMARKS)
        name = self.table.name
        if watermarks.progress.get(name) not in (None, watermarks.folders.get(name)):
            pending = Parts(watermarks.schema, {name: watermarks.progress[name]})
            self.warehouse.publish_parts({WATERMARKS: pending})


def load_incrementally(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    tables: Sequence[RawTable] = RAW_TABLES,
) -> DataFrame:
    """Load new data from a landing folder and return the `load_report`."""
    loaders = [TableLoader(warehouse, table, run_time) for table in tables]
    run_in_parallel(
        warehouse.spark, lambda loader: loader.load_landed(landing), loaders
    )
    return load_report(warehouse)


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return record counts by outcome and the resulting watermark per table and loaded delivery."""
    return warehouse.read(LOAD_LOG).selectExpr(
        "table_name",
        "delivered_on",
        "rows_read",
        "rows_loaded AS rows_inserted",
        "rows_late",
        "rows_known",
        "rows_rejected",
        "last_loaded_at AS mark_after",
    )


def load_state(warehouse: Warehouse, table: RawTable, before: LazyTables) -> DataFrame:
    """Return a table's row count, rows added since ``before``, dead letter count and watermark."""
    current = warehouse.tables()
    dead_letters = current[DEAD_LETTERS].filter(f"source_table = '{table.name}'")
    watermark = (
        current[WATERMARKS]
        .filter(f"table_name = '{table.name}'")
        .select("last_loaded_at")
    )
    origins = {
        "now": current[table.name],
        "before": before[table.name],
        "letter": dead_letters,
    }
    tagged_rows = union_all(
        df.selectExpr(f"'{name}' AS origin") for name, df in origins.items()
    )
    return tagged_rows.unionByName(watermark, allowMissingColumns=True).select(
        lit(table.name).alias("table_name"),
        expr("count_if(origin = 'now') AS row_count"),
        expr("count_if(origin = 'now') - count_if(origin = 'before') AS rows_added"),
        expr("count_if(origin = 'letter') AS dead_letters"),
        coalesce(F.max("last_loaded_at"), timestamp_literal(INITIAL_WATERMARK)).alias(
            "last_loaded_at"
        ),
    )


def record_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each delivered record's load outcome, ignoring changes made by later jobs."""

    def read_inserted(table: RawTable) -> DataFrame:
        return warehouse.read(insert_log_table(table)).selectExpr(
            f"'{table.name}' AS source_table",
            "delivered_on",
            f"{table.key} AS record_id",
            f"timestamp({table.event_time or 'NULL'}) AS event_time",
            f"'{INSERTED}' AS reason",
        )

    loaded = [table for table in RAW_TABLES if warehouse.find(insert_log_table(table))]
    return union_all(
        df.selectExpr(
            "source_table", "delivered_on", "record_id", "event_time", "reason outcome"
        )
        for df in (
            *map(read_inserted, loaded),
            *map(warehouse.read, (SKIPPED, DEAD_LETTERS)),
        )
    )
