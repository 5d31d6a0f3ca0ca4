"""Data quality rules and their evaluation.

Rules are declarative. Any number of tables and rules run as one query, with a single scan per
table and a single shuffle shared by all uniqueness rules.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from upkeep.functions.frames import create_literal_df, union_all

_ROW_KINDS = ("not_null", "accepted_values", "positive", "range", "after_start")
_TABLE_KINDS = ("unique", "row_count")


@dataclass(frozen=True)
class Rule:
    """An expectation on a column. Null values violate only ``not_null``.

    ``kind`` is one of:
        not_null: The value is not null.
        accepted_values: The value is one of ``values``.
        positive: The value is greater than zero.
        range: The value is between ``low`` and ``high``, both inclusive and optional.
        after_start: The value is greater than the column named by ``start``.
        unique: The value is unique. Every row with a duplicated value is a violation.
        row_count: The table has between ``low`` and ``high`` rows. A failure is one violation.
    """

    table: str
    column: str
    kind: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    start: str | None = None

    def __post_init__(self):
        if self.kind not in _ROW_KINDS + _TABLE_KINDS:
            raise ValueError(f"Unknown kind of rule: {self.kind}")


def rules_from_json(text: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with the fields of `Rule`."""
    return [
        Rule(**{**rule, "values": tuple(rule.get("values", ()))})
        for rule in json.loads(text)
    ]


def evaluate_suites(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return the violation count per suite and rule. Rules shared between suites run once."""
    rule_ids = _index_rules(rule for rules in suites.values() for rule in rules)
    matches = union_all(
        _observations(tables[name], rules, rule_ids)
        for name, rules in _group_by_table(rule_ids)
    )
    if any(rule.kind == "unique" for rule in rule_ids):
        counts = (
            matches.groupBy("rule_no", "value")
            .count()
            .filter("value IS NULL OR count > 1")
        )
    else:
        counts = matches.withColumn("count", lit(1))
    rule_totals = counts.groupBy("rule_no").agg(F.sum("count").alias("observed"))
    rule_metadata = create_literal_df(
        rule_totals.sparkSession,
        [
            (
                suite,
                rule.table,
                rule.column,
                rule.kind,
                rule_ids[rule],
                *_row_bounds(rule),
            )
            for suite, rules in suites.items()
            for rule in rules
        ],
        "suite string, table_name string, column_name string, rule string, "
        "rule_no int, min_rows double, max_rows double",
    )
    violations = (
        "CASE WHEN rule != 'row_count' THEN observed "
        "WHEN observed < min_rows OR observed > max_rows THEN 1 ELSE 0 END"
    )
    # ``rule_totals`` has at most one row per rule, so it is safe to broadcast.
    return (
        rule_metadata.join(broadcast(rule_totals), "rule_no", "left")
        .fillna(0, ["observed"])
        .selectExpr(
            "suite", "table_name", "column_name", "rule", f"{violations} AS violations"
        )
        .withColumn("passed", expr("violations = 0"))
    )


def evaluate_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its table, column, kind, violation count and pass status."""
    return evaluate_suites(tables, {"": rules}).drop("suite")


def summarize(report: DataFrame, group_col: str) -> DataFrame:
    """Aggregate a report by ``group_col``, adding a grand total row labelled ``'all'``."""
    return (
        report.withColumn(group_col, explode(array(group_col, lit("all"))))
        .groupBy(group_col)
        .agg(
            count("*").alias("rules_evaluated"),
            count_if("passed").alias("rules_passed"),
            F.sum("violations").alias("violations"),
            bool_and("passed").alias("passed"),
        )
    )


def find_violating_records(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per row-level violation, using each table's first column as the record id."""

    def find_violations(table: str, table_rules: list[Rule]) -> DataFrame:
        labels = [struct(lit(rule.column), lit(rule.kind)) for rule in table_rules]
        df = tables[table]
        return (
            _explode_by_rule(df, table_rules, labels)
            .select(lit(table), col(df.columns[0]).cast("string"), "_label.*")
            .toDF("table_name", "record_id", "column_name", "rule")
        )

    row_rules = (rule for rule in rules if rule.kind in _ROW_KINDS)
    return union_all(find_violations(*group) for group in _group_by_table(row_rules))


def _observations(
    df: DataFrame, rules: Sequence[Rule], rule_ids: Mapping[Rule, int]
) -> DataFrame:
    """Emit a ``rule_no`` per row and matching rule, with the ``value`` for uniqueness rules."""

    def build_label(rule: Rule) -> Column:
        value_sql = f"`{rule.column}`" if rule.kind == "unique" else "NULL"
        return expr(
            f"struct({rule_ids[rule]} AS rule_no, string({value_sql}) AS value)"
        )

    return _explode_by_rule(df, rules, list(map(build_label, rules))).select("_label.*")


def _explode_by_rule(
    df: DataFrame, rules: Sequence[Rule], labels: Sequence[Column]
) -> DataFrame:
    """Explode each row into one row per matching rule, with that rule's label as ``_label``."""
    conditions = [_is_counted(rule) for rule in rules]
    matches_any = lit(False)
    for cond in conditions:
        matches_any |= cond
    matches = array(
        *(when(cond, label) for cond, label in zip(conditions, labels, strict=True))
    )
    return (
        df.filter(matches_any)
        .withColumn("_label", explode(matches))
        .filter("_label IS NOT NULL")
    )


def _is_counted(rule: Rule) -> Column:
    """Build a predicate for rows that violate a row-level rule or count toward a table rule."""
    value = col(rule.column)
    match rule.kind:
        case "not_null":
            return value.isNull()
        case "accepted_values":
            return value.isNotNull() & ~value.isin(list(rule.values))
        case "unique":
            return value.isNotNull()
        case "row_count":
            return lit(True)
        case "positive":
            return value <= 0
        case "after_start":
            return value <= col(rule.start)
        case _:
            return (value < lit(rule.low)) | (value > lit(rule.high))


def _index_rules(rules: Iterable[Rule]) -> dict[Rule, int]:
    return {rule: index for index, rule in enumerate(dict.fromkeys(rules))}


def _row_bounds(rule: Rule) -> tuple[float | None, float | None]:
    return (rule.low, rule.high) if rule.kind == "row_count" else (None, None)


def _group_by_table(rules: Iterable[Rule]) -> Iterable[tuple[str, list[Rule]]]:
    rules_by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_table.setdefault(rule.table, []).append(rule)
    return rules_by_table.items()
