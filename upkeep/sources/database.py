"""Read from and write to a relational database over JDBC.

The caller supplies the connection settings, including any credentials.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_timestamp,
    pmod,
    timestamp_micros,
    unix_micros,
)

from upkeep.functions.dates import format_utc_timestamp
from upkeep.sources.files import FileSystem

_JDBC_BATCH_SIZE = "10000"
_BINS_PER_E_FOLD = 32
_TIME_UNITS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
_RENAME_TABLE_SQL = "ALTER TABLE {} RENAME TO {}"
_RENAME_STATEMENT_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")
_NO_SUCH_TABLE = re.compile(
    r"(table|relation)\b.* (does not|doesn't) exist", re.IGNORECASE
)


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as ``user``, ``password`` or ``sslmode``.
        max_connections: Maximum number of tasks writing to one table concurrently.
        instants_as_text: Write timestamps as UTC strings that the database casts, and read them
            back from their UTC components. Use this if the database has no time-zone-aware type and
            the JVM is not in UTC; JDBC would otherwise store local times, which are ambiguous for
            an hour when daylight saving time ends.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    instants_as_text: bool = False

    def write_table(
        self,
        table_name: str,
        df: DataFrame,
        on_staged: Callable[[str], None] = lambda name: None,
    ) -> None:
        """Atomically replace a table with the data and schema of ``df``.

        Rows are staged in ``<table_name>_incoming``, overwriting anything left by a failed attempt.
        JDBC commits per task, so executor loss can produce duplicates. The old table is therefore
        dropped and the staging table renamed, in one transaction, only if the row counts match.
        ``on_staged`` is called with the table name before that check.

        Pass a materialized DataFrame: the connection limit also caps the parallelism of the stage
        that computes it.
        """
        spark = df.sparkSession
        staging_table = f"{table_name}_incoming"
        self._fill(staging_table, df)
        on_staged(table_name)
        if (source_count := df.count()) != (
            staged_count := self.count_rows(spark, staging_table)
        ):
            raise RuntimeError(
                f"{table_name} has {source_count} rows, but {staged_count} arrived"
            )
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith(_RENAME_STATEMENT_URL_PREFIXES)
            else _RENAME_TABLE_SQL
        )
        drop_statements = (
            [f"DROP TABLE {table_name}"] if self.has_table(spark, table_name) else []
        )
        self._transact(
            spark, *drop_statements, rename_sql.format(staging_table, table_name)
        )

    def read_table(
        self,
        spark: SparkSession,
        table_name: str,
        predicates: Sequence[str] | None = None,
        instants: Collection[str] = (),
    ) -> DataFrame:
        """Read a table into a DataFrame.

        Args:
            predicates: SQL conditions, one per partition, such as those from `range_slices`.
                Each row must match exactly one.
            instants: Timestamp column names, used when ``instants_as_text`` is enabled.
        """
        return self.read_query(
            spark, f"SELECT * FROM {table_name}", predicates, instants
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        predicates: Sequence[str] | None = None,
        instants: Collection[str] = (),
    ) -> DataFrame:
        """Run a query in the database and return the result. See `read_table` for the arguments."""
        instants = instants if self.instants_as_text else ()
        if part_exprs := [
            f'{unit}("{name}") "{name} {unit}"'
            for name in instants
            for unit in _TIME_UNITS
        ]:
            query = f"SELECT plain.*, {', '.join(part_exprs)} FROM ({query}) plain"
        subquery = f"({query}) answer"
        df = spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=self._options()
        )
        for name in instants:
            parts = [f"{name} {unit}" for unit in _TIME_UNITS]
            base_ts = make_timestamp(
                *(F.col(part).cast("int") for part in parts), lit("UTC")
            )
            micros = unix_micros(base_ts) + pmod(unix_micros(name), 1_000_000)
            df = df.withColumn(name, timestamp_micros(micros)).drop(*parts)
        return df

    def has_table(self, spark: SparkSession, table_name: str) -> bool:
        """Return whether the table exists."""
        try:
            return bool(self.read_table(spark, table_name).columns)
        except (Py4JJavaError, PySparkException) as error:
            if _NO_SUCH_TABLE.search(str(error)):
                return False
            raise

    def count_rows(self, spark: SparkSession, table_name: str) -> int:
        """Count a table's rows in the database, returning 0 if the table does not exist."""
        if not self.has_table(spark, table_name):
            return 0
        return int(
            self.read_query(spark, f"SELECT COUNT(*) AS n FROM {table_name}").first()[0]
        )

    def range_slices(
        self, spark: SparkSession, table_name: str, column: str
    ) -> list[str] | None:
        """Build range predicates on a numeric column: about one per connection, plus one for nulls.

        Spark's ``partitionColumn`` uses a fixed stride, which only suits uniformly distributed
        values. To handle skew, the boundaries come from a log-scale histogram of at most a few
        thousand bins, computed in the database.
        """
        col = f'"{column}"'
        bin_expr = f"FLOOR(SIGN({col}) * LN(1 + ABS({col} * 1E0)) * {_BINS_PER_E_FOLD})"
        binned_sql = f"SELECT {col} AS v, {bin_expr} AS place FROM {table_name} WHERE {col} IS NOT NULL"
        histogram_sql = f"SELECT MAX(v) AS highest, COUNT(*) AS n FROM ({binned_sql}) placed GROUP BY place"
        bins = sorted(self.read_query(spark, histogram_sql).collect())

        bounds = []
        cumulative_count = 0
        target_size = sum(count for _, count in bins) / self.max_connections
        for bin_max, count in bins[:-1]:
            cumulative_count += count
            if cumulative_count >= target_size * (len(bounds) + 1):
                bounds.append(bin_max)
        if not bounds:
            return None
        inner_ranges = [
            f"{col} > {low} AND {col} <= {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{col} IS NULL",
            f"{col} <= {bounds[0]}",
            *inner_ranges,
            f"{col} > {bounds[-1]}",
        ]

    def _fill(self, table_name: str, df: DataFrame) -> None:
        """Recreate a table with the schema of ``df`` and load its rows."""
        timestamp_cols = [column for column, dtype in df.dtypes if dtype == "timestamp"]
        if not (self.instants_as_text and timestamp_cols):
            self._overwrite(table_name, df)
            return
        text_df = df.withColumns(
            {c: format_utc_timestamp(c) for c in timestamp_cols}
        ).fillna("", timestamp_cols)
        column_types = ", ".join(f"`{column}` VARCHAR(26)" for column in timestamp_cols)
        self._overwrite(
            f"{table_name}_text", text_df, createTableColumnTypes=column_types
        )
        self._overwrite(table_name, df.limit(0))
        select_list = ", ".join(
            (
                f"""TIMESTAMP(NULLIF("{column}", ''))"""
                if column in timestamp_cols
                else f'"{column}"'
            )
            for column in df.columns
        )
        insert_sql = (
            f"INSERT INTO {table_name} SELECT {select_list} FROM {table_name}_text"
        )
        self._transact(df.sparkSession, insert_sql, f"DROP TABLE {table_name}_text")

    def _overwrite(self, table_name: str, df: DataFrame, **overrides: str) -> None:
        options = self._options(
            dbtable=table_name, numPartitions=str(self.max_connections), **overrides
        )
        df.write.format("jdbc").options(**options).save(mode="overwrite")

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction, which Spark's JDBC source does not support."""
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _options(self, **overrides: str) -> dict[str, str]:
        batch_options = {"batchsize": _JDBC_BATCH_SIZE, "fetchsize": _JDBC_BATCH_SIZE}
        return {**batch_options, **self.options, "url": self.url, **overrides}


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return a temporary Derby database in a local folder, for running jobs without a server.

    Requires local mode: Derby runs inside the session's JVM and no other process can open it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "An embedded database needs local mode; supply a JDBC connection"
        )
    fs = FileSystem(spark, folder)
    path = urlparse(fs.qualify(folder)).path
    fs.make_folder(folder)
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    is_utc = java.time.ZoneId.systemDefault().normalized().getId() == "Z"
    return Database(f"jdbc:derby:{path}/data;create=true", instants_as_text=not is_utc)
