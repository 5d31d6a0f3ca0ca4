"""Locale-independent formatting of values for display. Stored tables stay numeric."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    create_map,
    format_number,
    inline,
    lit,
    struct,
    try_element_at,
)

# Colored status icon for each fault severity and alert level.
MARKERS = {"critical": "🔴", "high": "🟠", "warning": "🟠", "medium": "🟡", "low": "🟢"}

_LEVEL_COLUMNS = ("severity", "alert_level")


def as_count(value: Column) -> Column:
    """Format as a whole number, such as ``1,234,567``."""
    return format_number(value, 0)


def as_dollars(value: Column) -> Column:
    """Format as whole dollars, such as ``$12,345`` or ``$-86``."""
    return concat(lit("$"), as_count(_round_half_even(value, 0)))


def as_tenths(value: Column, unit: str) -> Column:
    """Format with one decimal place and a unit, such as ``41.0 hrs``."""
    return concat(_round_half_even(value, 1).cast("string"), lit(unit))


def as_marker(level: Column) -> Column:
    """Return the level's icon from `MARKERS`, or null for an unknown level."""
    return try_element_at(create_map(*map(lit, sum(MARKERS.items(), ()))), level)


# Formatters by column name suffix. The first match applies.
_FORMATS: dict[str | tuple[str, ...], Callable[[Column], Column]] = {
    ("_cost", "_usd", "_spend", "_savings"): as_dollars,
    "_share_pct": partial(as_tenths, unit="% of total"),
    "_pct": partial(as_tenths, unit="%"),
    "_hours": partial(as_tenths, unit=" hrs"),
}


def format_for_display(df: DataFrame) -> DataFrame:
    """Format money, percentages and hours as text; prepend ``marker`` if a level column exists."""
    formatted = df.withColumns(
        {
            name: formatter(col(name))
            for name in df.columns
            if (formatter := _get_formatter(name))
        }
    )
    level = next((name for name in _LEVEL_COLUMNS if name in df.columns), None)
    return (
        formatted.select(as_marker(col(level)).alias("marker"), "*")
        if level
        else formatted
    )


def display_cells(
    panel: str, df: DataFrame, item: Column, fields: Sequence[str]
) -> DataFrame:
    """Unpivot a panel's fields into rows of ``panel``, ``item``, ``field`` and ``display`` text.

    Fields without a unit suffix are formatted as a level or a count. Null values stay null.
    """

    def build_cell(name: str) -> Column:
        formatter = _get_formatter(name) or (
            as_marker if name in _LEVEL_COLUMNS else as_count
        )
        return struct(lit(name).alias("field"), formatter(col(name)).alias("display"))

    cells = inline(array(*map(build_cell, fields)))
    return df.select(
        lit(panel).alias("panel"), item.cast("string").alias("item"), cells
    )


def _get_formatter(name: str) -> Callable[[Column], Column] | None:
    return next(
        (
            formatter
            for suffixes, formatter in _FORMATS.items()
            if name.endswith(suffixes)
        ),
        None,
    )


def _round_half_even(value: Column, scale: int) -> Column:
    """Round half-even as a decimal, which avoids negative zero.

    Casting to nine decimal places first removes floating-point error, so that a mean of exactly
    41.05 is treated as a tie.
    """
    return bround(value.cast("decimal(30,9)"), scale)
