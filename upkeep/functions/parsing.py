"""Strict parsing of raw strings into typed values.

Spark's built-in casts are too lenient for ingestion: they accept ``2025`` as a date and ``y`` as
true. Here each value must match its type's expected format before it is cast. An invalid value
becomes null and marks its record as malformed without affecting other records.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

_DECIMAL_PATTERN = r"[+-]?(?=\.?\d)\d*+\.?\d*+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Anchored at the end of the previous match. Group 1 captures strings and punctuation, and
# group 2 captures the unquoted number that follows.
_NEXT_JSON_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])"
)


def parse_field(column: str, dtype: str) -> str:
    """Build SQL that parses a string column as ``dtype``, yielding null if blank or invalid."""
    if dtype == "string":
        return f"nullif({column}, '')"
    value = f"trim({column})"
    if dtype == "boolean":
        patterns = {"(?i)true|1": "true", "(?i)false|0": "false"}
    elif dtype == "date":
        patterns = {_DATE_PATTERN: value}
    elif dtype == "timestamp":
        patterns = {
            _LOCAL_TIMESTAMP_PATTERN: f"{value} || 'Z'",
            _LOCAL_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN: value,
        }
    else:
        # Rounding 1e-999999999 as a decimal would first expand it to a billion digits.
        scientific_expr = f"if(abs(try_cast({value} AS double)) < 1e-40, '0', {value})"
        patterns = {
            _DECIMAL_PATTERN: value,
            _DECIMAL_PATTERN + r"[eE][+-]?\d+": scientific_expr,
        }
    when_clauses = " ".join(
        rf"WHEN {value} RLIKE r'^(?:{pattern})\z' THEN {result}"
        for pattern, result in patterns.items()
    )
    validated_expr = f"CASE {when_clauses} END"
    if dtype == "int":
        validated_expr = f"try_cast({validated_expr} AS decimal(10,0))"
    return f"try_cast({validated_expr} AS {dtype})"


def all_parsed(raw_struct: str, fields: Mapping[str, str]) -> str:
    """Build a SQL predicate checking that every non-blank field of ``raw_struct`` was parsed."""
    return " AND ".join(
        f"({name} IS NOT NULL OR coalesce(trim({raw_struct}.{name}), '') = '')"
        for name, dtype in fields.items()
        if dtype != "string"
    )


def extract_json_fields(json_col: Column | str, field_names: Iterable[str]) -> Column:
    """Extract JSON fields as a struct of strings, or null if the input is not a valid object.

    By itself, ``from_json`` converts numbers via double, ignores content after the first value,
    and tolerates some syntax errors. To prevent this, numbers are quoted first, the input must
    parse as the first element of a two-element array, and the array is wrapped in an object with
    a corrupt-record column.
    """
    quoted = regexp_replace(json_col, _NEXT_JSON_NUMBER, '$1"$2"')
    wrapped = concat(lit('{"pair":['), quoted, lit(",null]}"))
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    parsed = from_json(
        wrapped, f"pair array<struct<{fields_ddl}>>, damaged string", _STRICT_JSON
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["damaged"].isNull() & (size(wrapper["pair"]) == 2)
        return when(is_valid, wrapper["pair"][0])

    # Bind the result to a lambda variable so the JSON is parsed once despite three references.
    return transform(array(parsed), unwrap)[0]
