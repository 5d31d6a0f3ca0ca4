"""Parquet-backed tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Every write
therefore goes to a new directory, and a small versioned catalog file records which directories make
up each table. Committing the next catalog file is the only step visible to readers. It lists the
directories of each changed table, and for every other table only the version that lists them.

A warehouse supports one writer application at a time, which may be multithreaded. Nothing is ever
deleted; `Warehouse.stale_folders` lists the paths that a retention job may remove.
"""

import json
import re
import threading
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from upkeep.functions.frames import create_literal_df, get_schema_ddl
from upkeep.schemas import DECLARED_SCHEMAS
from upkeep.sources.files import FileSystem, base_name, literal_path
from upkeep.sources.tables import LazyTables

# Metadata column holding a row's source file. Filtering on it lets Spark skip the other files.
FILE_PATH = "_metadata.file_path"

_PART = "part"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Parts:
    """A set of named Parquet partitions that are read as one table.

    Attributes:
        schema: The read schema. The files may contain additional columns.
        folders: The directory of each partition, such as one month or one delivery.
        progress: Markers of what a job has applied to the table so far. They are committed
            atomically with the data, so a rerun can skip completed work.
        retired: Files in those directories that are excluded because their rows were rewritten.
    """

    schema: str
    folders: Mapping[str, str] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)
    retired: Sequence[str] = field(default_factory=list)

    def only(self, names: Collection[str]) -> "Parts":
        """Return a copy with only the named partitions, ignoring unknown names."""
        selected = {
            name: folder for name, folder in self.folders.items() if name in names
        }
        return replace(self, folders=selected)

    def without(self, names: Collection[str]) -> "Parts":
        """Return a copy without the named partitions."""
        return self.only(self.folders.keys() - set(names))

    def prefixed(self, prefix: str) -> "Parts":
        """Return a copy with each partition renamed to ``<prefix>/<name>``."""
        renamed = {f"{prefix}/{name}": folder for name, folder in self.folders.items()}
        return replace(self, folders=renamed)

    def under(self, prefix: str, schema: str) -> "Parts":
        """Select the ``<prefix>/<name>`` partitions, strip the prefix and apply ``schema``."""
        scope = f"{prefix}/"
        items = self.folders.items()
        return Parts(
            schema, {n.removeprefix(scope): f for n, f in items if n.startswith(scope)}
        )

    def noting(self, progress: Mapping[str, Any]) -> "Parts":
        """Return a copy with ``progress`` merged into the existing progress markers."""
        return replace(self, progress={**self.progress, **progress})

    def read_as(self, schema: str) -> "Parts":
        """Return a copy with a different read schema."""
        return replace(self, schema=schema)

    def updated(self, other: "Parts") -> "Parts":
        """Return a copy with ``other`` merged in, replacing partitions with the same name."""
        folders = {**self.folders, **other.folders}
        retired = [*self.retired, *other.retired]
        return Parts(other.schema, folders, self.progress, retired).noting(
            other.progress
        )


@dataclass(frozen=True)
class _CatalogSnapshot:
    """The tables as of one catalog version, and the version that lists each table's partitions."""

    version: int = 0
    tables: Mapping[str, Parts] = field(default_factory=dict)
    listed_in: Mapping[str, int] = field(default_factory=dict)


def build_partition_name(by: Column | str) -> Column:
    """Build the expression for a row's partition name in a table partitioned by ``by``."""
    return coalesce(
        (col(by) if isinstance(by, str) else by).cast("string"), lit("none")
    )


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self._last_seen = _CatalogSnapshot()

    def names(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return sorted(self._catalog().tables)

    def parts(self, name: str) -> Parts:
        """Return a table's current partitions."""
        return _get_table_partitions(self._catalog().tables, name)

    def find(self, name: str) -> Parts | None:
        """Return a table's partitions, or None if it has never been committed."""
        return self._catalog().tables.get(name)

    def read(self, table: str | Parts) -> DataFrame:
        """Read a snapshot of a table or the given partitions, unaffected by later writes."""
        parts = self.parts(table) if isinstance(table, str) else table
        if not parts.folders:
            return create_literal_df(self.spark, [], parts.schema)
        paths = map(literal_path, parts.folders.values())
        df = self.spark.read.schema(parts.schema).parquet(*paths)
        return (
            df.filter(~col(FILE_PATH).isin(list(parts.retired)))
            if parts.retired
            else df
        )

    def tables(self) -> LazyTables:
        """Return all tables, loaded lazily and pinned to the current catalog version."""
        catalog = self._catalog().tables
        return LazyTables(lambda name: self.read(_get_table_partitions(catalog, name)))

    def stage(
        self,
        name: str,
        df: DataFrame,
        by: Column | str | None = None,
        rebalance: bool = True,
    ) -> Parts:
        """Write ``df`` without committing it, as a single partition or one per value of ``by``.

        Rebalancing costs a shuffle, but stops every task from writing a small file per partition
        while still splitting large partitions across tasks. Disable it if there are few partitions.
        """
        write_id = uuid4().hex
        write_dir = f"{self.root}/{name}/{write_id}"
        schema = get_schema_ddl(df)
        if by is None:
            df.write.parquet(write_dir)
            return Parts(schema, {write_id: write_dir})
        output_df = df.withColumn(_PART, build_partition_name(by))
        if rebalance:
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.partitionBy(_PART).parquet(write_dir)
        paths = self._files.children(write_dir)
        return Parts(
            schema, {unquote(base_name(path).partition("=")[2]): path for path in paths}
        )

    def publish(self, tables: Mapping[str, Parts]) -> None:
        """Replace whole tables in a single atomic commit."""
        with _COMMIT_LOCK:
            self._write_catalog(self._catalog(), tables)

    def publish_parts(
        self, tables: Mapping[str, Parts], drop: Collection[str] = ()
    ) -> None:
        """Atomically remove the partitions in ``drop`` and upsert the given partitions by name."""
        with _COMMIT_LOCK:
            catalog = self._catalog()
            changed = {
                name: catalog.tables.get(name, Parts(new.schema))
                .without(drop)
                .updated(new)
                for name, new in tables.items()
            }
            self._write_catalog(catalog, changed)

    def replace(
        self, name: str, df: DataFrame, by: Column | str | None = None
    ) -> DataFrame:
        """Overwrite a table and return its new rows, read back from storage."""
        parts = self.stage(name, df, by)
        self.publish({name: parts})
        return self.read(parts)

    def stale_folders(self) -> list[str]:
        """List unused directories and files, including failed writes. Call only when no job runs."""
        tables = self._catalog().tables.values()
        ref_counts = Counter(
            path for parts in tables for path in parts.folders.values()
        )
        referenced_parents = {path.rpartition("/")[0] for path in ref_counts}
        candidates = []
        for table_dir in self._files.children(self.root):
            for write_dir in self._files.children(table_dir):
                if _WRITE_ID_PATTERN.fullmatch(base_name(write_dir)):
                    candidates += (
                        self._files.children(write_dir)
                        if write_dir in referenced_parents
                        else [write_dir]
                    )
        retired_files = (unquote(uri) for parts in tables for uri in parts.retired)
        for file in map(self._files.qualify, retired_files):
            is_exclusive = (
                file.startswith(f"{self.root}/")
                and ref_counts[file.rpartition("/")[0]] == 1
            )
            candidates += [file] if is_exclusive and self._files.find(file) else []
        return [path for path in candidates if path not in ref_counts]

    def _catalog(self) -> _CatalogSnapshot:
        """Return the latest catalog, loading only the entries changed since the cached snapshot."""
        cached = self._last_seen
        version = self._newest_version(cached.version)
        if version == cached.version:
            return cached
        load_version = cache(
            lambda v: json.loads(self._files.read_text(self._catalog_path(v)))
        )
        table_versions = load_version(version)["listed_in"]
        tables = dict(cached.tables)
        for name, table_version in table_versions.items() - cached.listed_in.items():
            tables[name] = Parts(**load_version(table_version)["tables"][name])
        catalog = self._last_seen = _CatalogSnapshot(version, tables, table_versions)
        return catalog

    def _newest_version(self, version: int) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""
        step = 1
        while self._files.find(self._catalog_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += (
                step if self._files.find(self._catalog_path(version + step)) else 0
            )
        return version

    def _write_catalog(
        self, previous: _CatalogSnapshot, changed: Mapping[str, Parts]
    ) -> None:
        version = previous.version + 1
        table_versions = {**previous.listed_in, **dict.fromkeys(changed, version)}
        entries = {name: asdict(parts) for name, parts in changed.items()}
        catalog_json = json.dumps({"listed_in": table_versions, "tables": entries})
        self._files.create_text(self._catalog_path(version), catalog_json)
        self._last_seen = _CatalogSnapshot(
            version, {**previous.tables, **changed}, table_versions
        )

    def _catalog_path(self, version: int) -> str:
        return f"{self.root}/_catalog/{version:012d}.json"


def _get_table_partitions(catalog: Mapping[str, Parts], name: str) -> Parts:
    if name in catalog:
        return catalog[name]
    if name in DECLARED_SCHEMAS:
        return Parts(DECLARED_SCHEMAS[name])
    raise KeyError(f"The warehouse has no table {name}")
