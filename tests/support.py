"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from upkeep.functions.frames import create_literal_df
from upkeep.schemas import RawTable


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_raw_row(table: RawTable, row_number: int, overrides: dict) -> dict:
    """Build a raw row from `overrides`, defaulting to a generated ID and nulls in other columns."""
    converters = {
        "timestamp": utc,
        "date": day,
        "decimal": lambda value: Decimal(str(value)),
    }
    row = {
        **dict.fromkeys(table.fields),
        table.key: f"{table.key[0].upper()}{row_number:06d}",
    }
    for name, data_type in {**table.fields, "loaded_at": "timestamp"}.items():
        value, converter = overrides.get(name, row.get(name)), converters.get(
            data_type.partition("(")[0]
        )
        row[name] = (
            converter(value)
            if converter and isinstance(value, (str, int, float))
            else value
        )
    return row


def make_raw_df(spark, table: RawTable, rows: list[dict]) -> DataFrame:
    """Build a raw DataFrame from partial rows, filling in defaults with `make_raw_row`."""
    complete_rows = [
        tuple(make_raw_row(table, i, overrides).values())
        for i, overrides in enumerate(rows)
    ]
    return create_literal_df(spark, complete_rows, table.stored_schema)


def write_delivery(
    landing: str,
    table: RawTable,
    delivery_date: str,
    records: list[dict],
    file: str = "a",
) -> Path:
    """Write records (column name to text) as one file in the landing partition for `delivery_date`."""
    partition_dir = Path(landing, table.feed, f"delivered_on={delivery_date}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    path = partition_dir / f"{file}.{'json' if table.is_json else 'csv'}"
    with path.open("w", newline="", encoding="utf-8") as stream:
        if table.is_json:
            stream.writelines(json.dumps(record) + "\n" for record in records)
        else:
            writer = csv.DictWriter(stream, list(table.fields), lineterminator="\n")
            writer.writeheader()
            writer.writerows(records)
    return path


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in records(df.select(*columns))), key=_row_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_single_row(df: DataFrame) -> dict:
    (row,) = records(df)
    return row


def read_table(dataset: Path, name: str) -> list[dict]:
    return pq.read_table(dataset / f"{name}.parquet").to_pylist()


def run_sql(tables: dict[str, pa.Table], query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query)).to_pylist()


def assert_same_rows(actual, expected: list[dict], ordered: bool = False) -> None:
    """Assert that column names, values and duplicate counts match, with a tolerance for floats."""
    row_lists = [actual if isinstance(actual, list) else records(actual), expected]
    if not ordered:
        row_lists = [
            sorted(rows, key=lambda row: _row_sort_key(row.values()))
            for rows in row_lists
        ]
    for actual_row, expected_row in zip(*row_lists):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(row_lists[0]) == len(
        row_lists[1]
    ), f"{len(row_lists[0])} rows instead of {len(row_lists[1])}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(got, datetime) and isinstance(wanted, datetime):
        return got.astimezone(timezone.utc) == wanted.astimezone(timezone.utc)
    return type(got) is type(wanted) and got == wanted


def _row_sort_key(row) -> list:
    """Return a sort key that orders nulls last and ignores floating-point noise."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc)
        return round(value, 6) if isinstance(value, float) else value

    return [(value is None, normalize(value)) for value in row]
