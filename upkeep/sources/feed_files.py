"""Parse a feed's CSV or JSON files into typed records, and write records in those formats.

CSV columns are resolved by header name. JSON files contain one object per line or a single array of
objects. The executors first detect each file's layout. Line-delimited files are then split across
tasks; any other file is processed by a single task that finds its record boundaries. All records
then share the same parsing logic, so results do not depend on file size or layout.
"""

import csv
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    col,
    concat,
    expr,
    from_csv,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    struct,
    substr,
    to_json,
    translate,
    when,
    xxhash64,
)

from upkeep.functions.parsing import all_parsed, extract_json_fields, parse_field
from upkeep.schemas import RawTable
from upkeep.sources.files import literal_path
from upkeep.sources.record_bounds import (
    UNCLOSED_QUOTE_PATTERN,
    WELL_QUOTED_PATTERN,
    csv_records,
    json_elements,
)

# Used to detect changes to a file without reading it.
FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]

# RFC 4180: quotes are doubled, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_RECORDS_PER_FILE = 100_000
_RECORDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileLayout:
    """A file's header line (empty for JSON) and whether it needs record boundary detection."""

    header: str
    spans_lines: bool

    @property
    def columns(self) -> list[str]:
        """The column names in the header."""
        return next(csv.reader([self.header]))


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list `FILE_METADATA_COLUMNS` for non-empty files, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return (
        reader.load(list(map(literal_path, paths)))
        .select("_metadata.*")
        .select(FILE_METADATA_COLUMNS)
    )


def inspect_files(
    spark: SparkSession, table: RawTable, paths: Sequence[str]
) -> DataFrame:
    """Return the metadata, `FileLayout` fields and content ``digest`` of each non-empty file.

    The ``header`` of a CSV file is null if it has only blank lines.
    """
    text = col("text")
    if table.is_json:
        header = lit("")
        spans_lines = min_by(text.rlike(r"^\s*\["), "place")
    else:
        first_line = min_by(text, when(btrim(text, lit(" \r")) != "", col("place")))
        header = regexp_extract(first_line, r"^(?: *\r)*+([^\r]*)", 1)
        has_unclosed_quote = text.contains('"') & text.rlike(
            rf"^{UNCLOSED_QUOTE_PATTERN}\z"
        )
        spans_lines = bool_or(has_unclosed_quote | text.rlike(r"\r(?!\z)"))
    return (
        _read_text_chunks(spark, paths, "{" if table.is_json else "\n")
        .groupBy(FILE_METADATA_COLUMNS)
        .agg(
            header.alias("header"),
            spans_lines.alias("spans_lines"),
            F.sum(xxhash64(text).cast("decimal(28,0)")).alias("digest"),
        )
    )


def read_records(
    table: RawTable,
    paths: Sequence[str],
    files_df: DataFrame,
    layout: FileLayout,
    delivery: Column,
) -> DataFrame:
    """Read inspected files that share a layout into a DataFrame with `record_schema`.

    Every field is read as a string and then cast, so an invalid value does not affect other fields.

    Args:
        files_df: The ``file_path`` of each file to read. Other files under ``paths``, such as those
            that arrived after inspection, are skipped.
        delivery: Expression that derives a record's delivery name from its ``file_path``.
    """
    separator = "\n" if not table.is_json else "{" if layout.spans_lines else None
    text_df = _read_text_chunks(files_df.sparkSession, paths, separator).join(
        files_df, "file_path", "semi"
    )
    if layout.spans_lines:
        split_records = (
            json_elements
            if table.is_json
            else partial(csv_records, columns=len(layout.columns))
        )
        text_df = _assemble_records(text_df, split_records)
    raw_df = text_df.selectExpr(
        r"trim(TRAILING '\r' FROM text) AS record_data", "file_path"
    )
    raw_df = raw_df.filter("trim(record_data) != ''")

    parsed_df = (
        _parse_json(raw_df, table)
        if table.is_json
        else _parse_csv(raw_df, table, layout)
    )
    typed_cols = {
        name: expr(parse_field(f"text.{name}", dtype))
        for name, dtype in table.fields.items()
    }
    return (
        parsed_df.withColumns({**typed_cols, "delivery": delivery})
        .selectExpr(
            *table.fields,
            f"is_whole AND {all_parsed('text', table.fields)} AS is_readable",
            "record_data",
            "CAST(left(delivery, 10) AS date) AS delivered_on",
            "delivery",
        )
        # This no-op blocks predicate pushdown; pushed-down filters would repeat all the parsing.
        .selectExpr("inline(array(struct(*)))")
        .withColumn("record_uid", expr("uuid()"))
    )


def record_schema(table: RawTable) -> str:
    """Return the DDL schema of a landed record: its typed fields followed by the columns below.

    is_readable: Whether the record was well-formed and every field could be cast to its type.
    record_data: The raw record.
    delivered_on, delivery: The delivery date and name.
    record_uid: A UUID that distinguishes identical records. It is generated at read time, where a
        task retry produces the same value.
    """
    return (
        f"{table.schema}, is_readable boolean, record_data string, "
        "delivered_on date, delivery string, record_uid string"
    )


def feed_writer(raw_df: DataFrame, table: RawTable) -> DataFrameWriter:
    """Return a writer for raw records (string columns or JSON ``payload``) in the feed's format."""
    if table.is_json:
        writer = raw_df.withColumn("payload", _to_json_line("payload")).write.format(
            "text"
        )
    else:
        writer = raw_df.write.format("csv").options(**CSV_DIALECT)
    return writer.option("maxRecordsPerFile", _RECORDS_PER_FILE)


def _read_text_chunks(
    spark: SparkSession, paths: Sequence[str], separator: str | None
) -> DataFrame:
    """Read files as ``text`` chunks split on ``separator``, or on any line ending if it is None.

    ``place`` is the sort key for chunks within a file. JSON that may be an array is split on
    opening braces, since the entire array can be on one line.
    """
    escaped_paths = list(map(literal_path, paths))
    return spark.read.text(
        escaped_paths, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "make_valid_utf8(value) AS text",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        *(f"_metadata.{name}" for name in FILE_METADATA_COLUMNS),
    )


def _assemble_records(
    chunks_df: DataFrame, split_records: Callable[[Iterable[str]], Iterator[str]]
) -> DataFrame:
    """Apply ``split_records`` to each file's chunks in order.

    The sort can spill to disk and the remaining steps stream, so a file need not fit in memory.
    """

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            records = filter(None, split_records(text for _, text in file_rows))
            while texts := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"file_path": [path] * len(texts), "text": texts})

    sorted_df = chunks_df.repartition("file_path").sortWithinPartitions(
        "file_path", "place"
    )
    return sorted_df.select("file_path", "text").mapInArrow(
        assemble_partition, "file_path string, text string"
    )


def _parse_csv(raw_df: DataFrame, table: RawTable, layout: FileLayout) -> DataFrame:
    """Parse CSV records into a ``text`` struct of string fields.

    ``is_whole`` is true if the quoting is valid and the field count matches the header. Header
    lines are dropped, including repeats such as those in concatenated files.
    """
    line = col("record_data")
    columns = layout.columns
    # Prepend an empty field so the parser does not treat a leading U+FEFF as a byte-order mark.
    schema = ", ".join(
        f"_{suffix} string" for suffix in ("empty", *range(len(columns)), "ragged")
    )
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "_ragged"}
    cells = from_csv(concat(lit(","), line), schema, options)
    field_exprs = ", ".join(
        (
            f"cells._{columns.index(name)} AS {name}"
            if name in columns
            else f"string(NULL) AS {name}"
        )
        for name in table.fields
    )
    raw_struct = struct(
        *(col(f"cells._{i}").alias(name) for i, name in enumerate(columns))
    )
    is_well_quoted = ~line.contains('"') | line.rlike(rf"^{WELL_QUOTED_PATTERN}\z")
    return (
        raw_df.filter(line != layout.header)
        .withColumn("cells", cells)
        .withColumn("is_whole", isnull("cells._ragged") & is_well_quoted)
        .withColumns(
            {
                "text": expr(f"struct({field_exprs})"),
                "record_data": when(col("is_whole"), to_json(raw_struct)).otherwise(
                    line
                ),
            }
        )
    )


def _parse_json(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Parse JSON records into a ``text`` struct. ``is_whole`` flags well-formed objects."""
    parsed_df = raw_df.withColumn(
        "text", extract_json_fields("record_data", table.fields)
    )
    return parsed_df.withColumn("is_whole", isnotnull("text"))


def _to_json_line(payload_col: str) -> Column:
    """Format a payload as a single line.

    Anything other than a valid object or a single line starting with ``{`` becomes a JSON string.
    """
    text = col(payload_col)
    json_array = to_json(array(text))
    return (
        when(text.rlike(r"^\{[^\r\n]*\z"), text)
        .when(
            isnotnull(extract_json_fields(text, ["any"])), translate(text, "\r\n", "  ")
        )
        .otherwise(substr(json_array, lit(2), length(json_array) - 2))
    )
