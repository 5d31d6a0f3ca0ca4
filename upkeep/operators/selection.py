"""Dashboard filters for faults and repairs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from upkeep.functions.dates import timestamp_literal, utc_date
from upkeep.operators.relational import semi_join
from upkeep.schemas import FAULTS, REPAIRS, SEVERITIES


@dataclass(frozen=True)
class Selection:
    """The filter values selected by a user. An empty collection matches no rows.

    Attributes:
        components: Components to include. None selects every component that has had a fault.
        severities: Severities to include. Applies to faults only.
        start: The earliest fault time, inclusive; UTC if naive. None means unbounded.
        end: The latest fault time, with the same semantics as ``start``.
    """

    components: Collection[str] | None = None
    severities: Collection[str] = SEVERITIES
    start: datetime | None = None
    end: datetime | None = None


def select_faults(
    raw_faults: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the faults matching every filter. A null component, severity or time never matches."""
    component = col("component")
    occurred_at = col("occurred_at")
    condition = occurred_at.isNotNull() & col("severity").isin(
        list(selection.severities)
    )
    if selection.components is None:
        condition &= component.isNotNull()
    else:
        condition &= component.isin(list(selection.components))
    if selection.start:
        condition &= occurred_at >= timestamp_literal(selection.start)
    if selection.end:
        condition &= occurred_at <= timestamp_literal(selection.end)
    return raw_faults.filter(condition).selectExpr(*FAULTS.fields)


def select_repairs(
    raw_repairs: DataFrame, raw_faults: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the repairs of the selected components, regardless of severity, time or validity."""
    repairs = raw_repairs.selectExpr(*REPAIRS.fields)
    if selection.components is None:
        return semi_join(repairs, raw_faults, "component")
    return repairs.filter(col("component").isin(list(selection.components)))


def filter_domain(raw_faults: DataFrame) -> DataFrame:
    """Return the filter options: each distinct component, with the date range of all faults."""
    date_range = raw_faults.select(
        struct(
            utc_date(F.min("occurred_at")).alias("first_date"),
            utc_date(F.max("occurred_at")).alias("last_date"),
        )
    )
    components = raw_faults.select("component").dropna().distinct()
    return (
        components.withColumn("span", date_range.scalar())
        .select("component", "span.*")
        .orderBy("component")
    )
