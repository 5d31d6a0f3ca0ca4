"""Means, percentages and monetary totals, rounded only once from the exact value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

MONEY = "decimal(18,2)"


def safe_divide(
    numerator: Column | str, denominator: Column | str, result_type: str
) -> Column:
    """Divide a decimal by a count, rounding half away from zero; null on division by zero."""
    return try_divide(numerator, denominator).cast(result_type)


def mean(value: Column | str, result_type: str) -> Column:
    """Aggregate a decimal column to its mean, rounded once to ``result_type``.

    The built-in decimal ``avg`` keeps only four extra decimal places, so rounding its result
    would cause double rounding and turn 0.0049998 into 0.01.
    """
    return safe_divide(F.sum(value), F.count(value), result_type)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to two decimal places."""
    return safe_divide((count * 100).cast("decimal(20,0)"), total, "decimal(5,2)")


def sum_counts(count: Column | str) -> Column:
    """Sum the non-null counts, returning zero if there are none."""
    return coalesce(F.sum(count), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def repair_cost() -> Column:
    """Return a repair's parts cost plus labor cost, or null if either is null."""
    return expr("parts_cost_usd + labor_cost_usd")


def is_critical() -> Column:
    """Return whether a fault has critical severity, the highest level."""
    return expr("severity = 'critical'")
