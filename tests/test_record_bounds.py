"""Test record boundary detection when lines and records differ. Malformed inputs are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from upkeep.sources.record_bounds import csv_records, json_elements

SPECIAL_CHAR_TEXT = st.text('a,"\r\n {}[]:\\', max_size=6)
LINE_ENDS = st.sampled_from(["\n", "\r\n", "\r"])
JSON_VALUES = st.recursive(
    st.none() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=8,
)


def split_csv_records(text: str) -> list[str]:
    return list(filter(None, csv_records(text.split("\n"), 3)))


def split_json_elements(text: str) -> list[str]:
    return list(filter(None, json_elements(text.split("{"))))


@given(
    st.lists(
        st.tuples(
            st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT),
            LINE_ENDS,
        )
    )
)
def test_valid_csv_splits_into_original_records(rows):
    def serialize_row(fields: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    text = "".join(serialize_row(fields) + line_end for fields, line_end in rows)
    assert split_csv_records(text) == [serialize_row(fields) for fields, _ in rows]


@pytest.mark.parametrize(
    "expected",
    [
        ['B,2,"oops', "C,3,m", "D,4,m"],
        ['B,2,"oops', 'C,3,"quoted, properly"', 'D,4,"two\nlines"'],
        ['B,2,"oops', 'C,3,""', 'D,4,"again', "E,5,m"],
        ['B,"2,m', 'C,3,wheel 17"', "D,4,m"],
    ],
)
def test_unclosed_quote_does_not_consume_following_lines(expected):
    assert split_csv_records("\n".join(expected)) == expected


def test_many_unclosed_quotes_parse_in_linear_time():
    assert len(split_csv_records('a","b\n' * 50_000)) == 50_000


@given(
    st.lists(st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES) | SPECIAL_CHAR_TEXT),
    st.sampled_from([None, 1]),
)
def test_valid_json_array_splits_into_elements(elements, indent):
    assert (
        list(map(json.loads, split_json_elements(json.dumps(elements, indent=indent))))
        == elements
    )


@pytest.mark.parametrize(
    "gap", [",", ",\n  ", "\n"], ids=["one line", "pretty", "no commas"]
)
@pytest.mark.parametrize(
    "broken",
    ['{"a": NaN}', '{"a": 1', '{"a": "open}', '{"a": [1}', '{"a": {"b": 1}', '{a": 1}'],
)
def test_malformed_json_element_does_not_corrupt_adjacent_elements(broken, gap):
    array_body = gap.join(['{"a": 0}', broken, '{"a": 2}', '{"a": 3}'])
    first, _, *rest = split_json_elements(f"[{array_body}]")
    assert [first, *rest] == ['{"a": 0}', '{"a": 2}', '{"a": 3}']


def test_truncated_json_array_preserves_complete_elements():
    assert split_json_elements('[{"a": 1}, {"a": 2}') == ['{"a": 1}', '{"a": 2}']
    assert split_json_elements('[{"a": 1}, {"a": "tw') == ['{"a": 1}', '{"a": "tw']
