"""Tests for date arithmetic and strict string parsing."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests import by_hand
from tests.support import day, collect_single_row, records, utc
from upkeep.functions import dates
from upkeep.functions.frames import create_literal_df
from upkeep.functions.measures import mean
from upkeep.functions.parsing import extract_json_fields, parse_field


def evaluate(spark, schema, rows, expression):
    result = create_literal_df(spark, rows, schema).select(expression.alias("value"))
    return [row["value"] for row in records(result)]


def parse_values(spark, data_type, raw_values):
    return evaluate(
        spark, "t string", [(t,) for t in raw_values], expr(parse_field("t", data_type))
    )


def test_month_truncation_and_minute_formatting_use_utc(spark):
    iso_strings = ("2024-03-01", "2024-02-29T23:59:59.999999", "1969-12-31T23:59:59.5")
    rows = [(utc(text),) for text in iso_strings]
    months = evaluate(spark, "t timestamp", [*rows, (None,)], dates.utc_month("t"))
    assert months == [day("2024-03-01"), day("2024-02-01"), day("1969-12-01"), None]
    minutes = evaluate(spark, "t timestamp", rows, dates.format_utc_minute("t"))
    assert minutes == ["2024-03-01 00:00", "2024-02-29 23:59", "1969-12-31 23:59"]


def test_naive_datetime_is_treated_as_utc():
    assert dates.epoch_micros(datetime(1970, 1, 1, 0, 0, 1, 5)) == 1_000_005
    assert dates.epoch_micros(datetime.fromisoformat("1970-01-01T01:00:00+01:00")) == 0


def test_whole_years_between_accounts_for_month_day_and_time(spark):
    expected_ages = {
        ("2020-02-29", "2021-02-28T23:59:59"): 0,
        ("2020-02-29", "2021-03-01"): 1,
        ("2020-02-29", "2024-02-29"): 4,
        ("2023-05-01", "2023-01-15"): 0,
        ("2023-05-01", "2022-01-15"): -1,
        ("2023-05-01", "2022-05-01"): -1,
        ("2023-05-01", "2022-05-01T00:00:00.000001"): 0,
    }
    age = dates.whole_years_between(
        dates.date_key("made"), dates.utc_fractional_date_key("at")
    )
    rows = [(day(start), utc(end)) for start, end in expected_ages]
    assert evaluate(spark, "made date, at timestamp", rows, age) == list(
        expected_ages.values()
    )


def test_mean_avoids_double_rounding(spark):
    hours_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(8,2)) AS h"
    )
    assert collect_single_row(hours_df.agg(mean("h", "decimal(8,2)").alias("m")))[
        "m"
    ] == Decimal("0.00")


# The malformed values below are synthetic test data.
PARSE_CASES = {
    "int": {
        " 72.0 ": 72,
        "-2.5": -3,
        ".5": 1,
        "+1E3": 1000,
        "0e99": 0,
        "1e-999999999": 0,
        "2147483647.4": 2147483647,
        **dict.fromkeys(
            ["2147483647.5", "1e999999999999", "12,5", "1d", "0x1", "7\n", "٣", "NaN"]
        ),
    },
    "decimal(5,2)": {
        "999.994": Decimal("999.99"),
        "1.005": Decimal("1.01"),
        "999.995": None,
    },
    "boolean": {"TRUE": True, " 0 ": False, "yes": None, "t": None, "1.0": None},
    "date": {
        "2024-02-29": day("2024-02-29"),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-01-01T00:00:00"]
        ),
    },
    "timestamp": {
        "2024-03-10 02:30:00": utc("2024-03-10T02:30:00"),
        "2025-01-07T09:30:00.25-05:30": utc("2025-01-07T15:00:00.250"),
        "2025-01-07T24:00:00": None,
        "2025-01-07T23:59:60": None,
        "2025-01-07T09:30": None,
        "2025-01-07T09:30:00.1234567": None,
        "2025-01-07T09:30:00 UTC": None,
    },
    "string": {"": None, " ": " "},
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_field_accepts_only_valid_formats(spark, kind):
    assert (
        dict(zip(PARSE_CASES[kind], parse_values(spark, kind, PARSE_CASES[kind])))
        == PARSE_CASES[kind]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789559.e-+ ", max_size=7), min_size=60, max_size=60))
def test_decimal_parsing_matches_reference(spark, texts):
    def parse_expected(text):
        try:
            return by_hand.parse(text, "decimal(5,2)")
        except ValueError:
            return None

    assert parse_values(spark, "decimal(5,2)", texts) == [
        parse_expected(text) for text in texts
    ]


def test_json_extraction_preserves_original_value_text(spark):
    cases = {
        '{"a": 1.50}': {"a": "1.50"},
        '{"x": [1, {"y": -2e3}], "a": 0.004999999999999999999 }': {
            "a": "0.004999999999999999999"
        },
        '{"a": "say \\"3, \\\\", "b": 4}': {"a": 'say "3, \\'},
        '{"a": true}': {"a": "true"},
        '{"A": 1}': {"a": None},
        "{}": {"a": None},
        **dict.fromkeys(
            ['{"a": 1} x', '{"a": 1},{}', "{'a': 1}", '{"a": 01}', '{"a": NaN}']
        ),
        **dict.fromkeys(['{"a": 1', "{1: 2}", '[{"a": 1}]', "null", '""', "5", ""]),
    }
    actual = evaluate(
        spark, "t string", [(p,) for p in cases], extract_json_fields("t", ["a"])
    )
    assert dict(zip(cases, actual)) == cases


def test_parses_large_json_payload(spark):
    payload = (
        '{"a": "' + "\\n1, " * 100_000 + '"' + ', "c": "d"' * 50_000 + ', "b": 1.10}'
    )
    (fields,) = evaluate(
        spark, "t string", [(payload,)], extract_json_fields("t", ["a", "b"])
    )
    assert fields == {"a": "\n1, " * 100_000, "b": "1.10"}
