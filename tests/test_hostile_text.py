"""Fuzz tests for round-tripping arbitrary strings through files and databases.

The malformed strings in this module are synthetic test data.
"""

import random

import pytest

from tests import by_hand
from tests.support import assert_same_rows, day, make_raw_df, records
from upkeep.functions.frames import create_literal_df
from upkeep.schemas import FAULTS, REPAIRS, VEHICLES
from upkeep.sources.database import embedded_database
from upkeep.sources.exports import export_table, read_export
from upkeep.sources.landing import land_records, read_feed

DELIVERED_ON = day("2025-01-01")
ALPHABET = '"",\\\r\n \t#1.e\x00\x01\ufeff\u2028é🔧'
PAYLOAD = (
    '{"repair_id": "R\\"1\\\\", "mttr_hours": -12.345e1, "severity": 10.50, "labor_hours": " 2 ", '
    '"warranty_claim": true, "repair_end": "2025-01-31 23:59:59.5+01:00", "x": [0, null]}'
)


def generate_random_text(rng: random.Random, alphabet: str = ALPHABET) -> str | None:
    length = rng.randrange(-1, 5)
    return None if length < 0 else "".join(rng.choices(alphabet, k=length))


def assert_round_trip(spark, landing, table, input_records: list[dict]) -> None:
    schema = ", ".join(f"{name} string" for name in input_records[0])
    rows = [(*record.values(), DELIVERED_ON) for record in input_records]
    land_records(
        create_literal_df(spark, rows, f"{schema}, delivered_on date"), landing, table
    )
    actual_df = read_feed(spark, landing, table).select(
        *table.fields, "delivered_on", "is_readable"
    )
    dated_records = [
        {**record, "delivered_on": DELIVERED_ON} for record in input_records
    ]
    assert_same_rows(actual_df, by_hand.scan(table, dated_records))


@pytest.mark.parametrize("table", [VEHICLES, FAULTS], ids=lambda table: table.feed)
def test_csv_round_trip_with_special_characters(spark, landing, table):
    rng = random.Random(5)
    input_records = [
        {name: generate_random_text(rng) for name in table.fields} for _ in range(4_000)
    ]
    assert_round_trip(
        spark, landing, table, [dict.fromkeys(table.fields), *input_records]
    )


def test_csv_round_trip_with_multiple_input_splits(spark, landing):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    rng = random.Random(5)
    alphabet = ALPHABET.replace("\r\n", "")
    input_records = [
        {name: generate_random_text(rng, alphabet) for name in VEHICLES.fields}
        for _ in range(4_000)
    ]
    assert_round_trip(
        spark, landing, VEHICLES, [dict.fromkeys(VEHICLES.fields), *input_records]
    )


def test_corrupted_json_parsing_matches_reference(spark, landing):
    rng = random.Random(5)

    def corrupt(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'"\\,:{}[] \n\r\t0-.e', "null"])
        return text[:start] + replacement + text[start + rng.choice([0, 0, 1, 9]) :]

    payloads = [corrupt(rng.choice([PAYLOAD, corrupt(PAYLOAD)])) for _ in range(8_000)]
    assert_round_trip(
        spark, landing, REPAIRS, [{"payload": payload} for payload in payloads]
    )


@pytest.fixture(scope="module")
def stored_repairs(spark):
    rng = random.Random(5)
    string_columns = [
        name for name, data_type in REPAIRS.fields.items() if data_type == "string"
    ]
    timestamps = [
        "0001-01-02",
        "1899-12-31T12:00",
        "1969-12-31T23:59:59.999999",
        "9999-12-30",
        None,
    ]
    rows = [
        {
            **{name: generate_random_text(rng) for name in string_columns},
            "repair_start": rng.choice(timestamps),
        }
        for _ in range(2_000)
    ]
    return make_raw_df(spark, REPAIRS, rows).drop("loaded_at")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_strings_and_timestamps(
    spark, stored_repairs, tmp_path, file_format
):
    export_table(stored_repairs, REPAIRS, str(tmp_path), file_format)
    expected_df = (
        stored_repairs.replace("", None) if file_format == "csv" else stored_repairs
    )
    assert_same_rows(
        read_export(spark, REPAIRS, str(tmp_path), file_format), records(expected_df)
    )


def test_database_round_trips_strings_and_timestamps(spark, stored_repairs, tmp_path):
    database = embedded_database(spark, str(tmp_path))
    database.write_table("repairs", stored_repairs)
    actual_df = database.read_table(
        spark, "repairs", instants=["repair_start", "repair_end"]
    )
    assert_same_rows(actual_df, records(stored_repairs))
