"""Test marts, alerts and dashboard panels against known expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import day, collect_single_row, make_raw_df, values
from upkeep.functions.frames import create_literal_df
from upkeep.operators import alert_panels, battery, fault_panels, repair_panels, spikes
from upkeep.operators.display import format_for_display
from upkeep.operators.failure_rates import etl_failure_rates
from upkeep.operators.repair_times import etl_mttr
from upkeep.operators.selection import Selection, select_faults, select_repairs
from upkeep.operators.staging import stage_faults, stage_repairs, stage_telemetry
from upkeep.operators.vehicle_health import etl_vehicle_health, vehicle_health_mart
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY


def month(offset: int):
    return day(f"{2020 + offset // 12}-{offset % 12 + 1:02d}-01")


def make_monthly_counts(spark, counts_by_vehicle: dict[str, list[int]]):
    """Build consecutive monthly fault counts for one component per vehicle, omitting zeros."""
    rows = [
        (vehicle_id, "model", "fleet", "pump", month(offset), count, 0)
        for vehicle_id, counts in counts_by_vehicle.items()
        for offset, count in enumerate(counts)
        if count
    ]
    return create_literal_df(
        spark,
        rows,
        "vehicle_id string, vehicle_model string, fleet_id string, component string, "
        "period_month date, total_faults bigint, critical_faults bigint",
    )


def test_mttr_mean_and_median_hours(spark):
    hours_by_component = {
        "even": [10, 20],
        "odd": [1, 1, 2, 9, 9],
        "repeated": [1, 5, 5, 100],
        "tie": ["1.00", "1.01", None],
        "unknown": [None],
    }
    rows = [
        {"component": name, "mttr_hours": h}
        for name, hours in hours_by_component.items()
        for h in hours
    ]
    mart_df = etl_mttr(make_raw_df(spark, REPAIRS, rows))
    assert values(
        mart_df, "component", "avg_mttr_hours", "median_mttr_hours", "total_repairs"
    ) == [
        ("even", 15, 15, 2),
        ("odd", Decimal("4.40"), 2, 5),
        ("repeated", Decimal("27.75"), 5, 4),
        ("tie", Decimal("1.01"), Decimal("1.01"), 3),
        ("unknown", None, None, 1),
    ]


@pytest.mark.parametrize(
    ("statuses", "rate"),
    [([True, True, False, True], "25.00"), ([True, False, None], "33.33")],
)
def test_failure_rate_is_percentage_of_unresolved_faults(spark, statuses, rate):
    faults_df = make_raw_df(
        spark, FAULTS, [{"resolved": status} for status in statuses]
    )
    assert collect_single_row(etl_failure_rates(faults_df))[
        "failure_rate_pct"
    ] == Decimal(rate)


def test_vehicle_health_marts_attribute_repair_costs_differently(spark):
    dates = ("2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-02-05")
    snapshots = [
        {"vehicle_id": "V", "recorded_at": date, "battery_soh_pct": 90}
        for date in dates
    ]
    common_fields = {"fault_id": "F", "vehicle_id": "V", "severity": "low"}
    repair = {
        "repair_start": "2024-02-01",
        "repair_end": "2024-02-02",
        "mttr_hours": 24,
    }
    repair |= {"parts_cost_usd": 99, "labor_cost_usd": 51}
    telemetry_df = make_raw_df(spark, TELEMETRY, snapshots)
    faults_df = make_raw_df(
        spark, FAULTS, [{**common_fields, "occurred_at": "2024-01-31"}]
    )
    repairs_df = make_raw_df(spark, REPAIRS, [{**common_fields, **repair}])

    def collect_monthly_costs(mart_df):
        return [
            cost for _, cost in values(mart_df, "period_month", "total_repair_cost")
        ]

    assert collect_monthly_costs(
        etl_vehicle_health(telemetry_df, faults_df, repairs_df)
    ) == [150, 0]
    assert collect_monthly_costs(
        etl_vehicle_health(telemetry_df, faults_df, repairs_df, fan_out=True)
    ) == [600, 0]
    staged_dfs = (
        stage_telemetry(telemetry_df),
        stage_faults(faults_df),
        stage_repairs(repairs_df),
    )
    assert collect_monthly_costs(vehicle_health_mart(*staged_dfs)) == [0, 150]


def test_alert_thresholds_are_inclusive(spark):
    counts_by_vehicle = {
        "exactly two": [1, 1, 1, 1, 2, 6],
        "exactly two, reversed": [6, 2, 1, 1, 1, 1],
        "exactly three": [1] * 3 + [2] * 9 + [5],
        "huge": [count * 10**11 for count in (1, 1, 1, 1, 2, 6)],
        "huge, just under": [10**11] * 4 + [2 * 10**11, 6 * 10**11 - 1],
        "short": [1, 1, 1, 1, 50],
        "flat": [2] * 12,
    }
    alerts_df = spikes.spike_alerts(make_monthly_counts(spark, counts_by_vehicle))
    assert values(alerts_df, "vehicle_id", "z_score", "alert_level") == [
        ("exactly three", 3, "critical"),
        ("exactly two", 2, "warning"),
        ("exactly two, reversed", 2, "warning"),
        ("huge", 2, "warning"),
    ]


def test_alert_thresholds_are_configurable(spark):
    counts_df = make_monthly_counts(spark, {"V": [1, 1, 1, 1, 50]})
    alerts_df = spikes.spike_alerts(
        counts_df, thresholds=spikes.Thresholds(warning=1, critical=1.75)
    )
    assert values(alerts_df, "z_score", "alert_level") == [
        (Decimal("1.79"), "critical")
    ]


def test_alert_table_rounds_half_to_even(spark):
    counts_by_vehicle = {
        "2.25": [1] * 19 + [26],
        "2.35": [1] * 19 + [28],
        "2.45": [1] * 19 + [30],
    }
    display_df = alert_panels.alert_table(
        spikes.spike_alerts(make_monthly_counts(spark, counts_by_vehicle))
    )
    assert values(display_df, "avg_faults") == [
        Decimal("2.2"),
        Decimal("2.4"),
        Decimal("2.4"),
    ]


def test_trailing_baseline_includes_empty_months_and_excludes_future_months(spark):
    counts_by_vehicle = {
        "ends": [1, 0, 0, 1, 4],
        "goes on": [1, 0, 0, 1, 4, 1, 2],
        "flat": [1, 1, 1, 9],
    }
    alerts_df = spikes.trailing_spike_alerts(
        make_monthly_counts(spark, counts_by_vehicle)
    )
    assert values(
        alerts_df, "vehicle_id", "period_month", "baseline_months", "avg_faults"
    ) == [
        ("ends", month(4), 4, 0.5),
        ("goes on", month(4), 4, 0.5),
    ]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    counts_by_vehicle = {
        "ladder": [1] * 8 + [10**power for power in range(1, 12)],
        "once": [1, 1, 1, 1, 2, 6],
        "twins": [1] * 20 + [9, 9],
        "unchanged": [3, 3, 3],
    }
    baselines_df = spikes.sigma_clipped_baselines(
        make_monthly_counts(spark, counts_by_vehicle)
    )
    assert values(
        baselines_df, "vehicle_id", "rounds", "months_removed", "avg_faults"
    ) == [
        ("ladder", 11, 11, 1.0),
        ("once", 1, 1, 1.2),
        ("twins", 1, 2, 1.0),
        ("unchanged", 0, 0, 3.0),
    ]


def test_battery_projection(spark):
    soh_curves = {
        "at the threshold": lambda n: 80 + Decimal("0.07") * (9 - n),
        "falling": lambda n: 95 - Decimal("0.5") * n,
        "flat": lambda n: Decimal("91.37"),
    }
    rows = [
        (name, month(n), curve(n))
        for name, curve in soh_curves.items()
        for n in (0, 1, 2, 5, 8, 9)
    ]
    schema = "vehicle_id string, period_month date, avg_battery_soh_pct decimal(5,2)"
    projection_df = battery.project_battery_life(create_literal_df(spark, rows, schema))
    assert values(
        projection_df, "slope_pct_per_month", "fitted_soh_pct", "months_to_threshold"
    ) == [
        (-0.5, 90.5, 21.0),
        (-0.07, 80.0, 0.0),
        (0.0, 91.37, None),
    ]


def test_fault_trend_fills_missing_months_with_zero(spark):
    faults_df = make_raw_df(
        spark, FAULTS, [{"occurred_at": "2024-01-15"}, {"occurred_at": "2024-03-01"}]
    )
    trend_df = fault_panels.monthly_fault_trend(fault_panels.fault_measures(faults_df))
    assert values(trend_df, "month_end", "faults") == [
        (day("2024-01-31"), 1),
        (day("2024-02-29"), 0),
        (day("2024-03-31"), 1),
    ]


def test_format_for_display_adds_units(spark):
    schema = "severity string, total_cost decimal(18,2), share_pct double, mttr_hours double, n int"
    rows = [
        ("high", Decimal("1234567.89"), 12.34, 5.0, 1),
        ("urgent", None, None, None, 2),
    ]
    display_df = format_for_display(create_literal_df(spark, rows, schema))
    assert values(display_df, *display_df.columns) == [
        ("🟠", "high", "$1,234,568", "12.3%", "5.0 hrs", 1),
        (None, "urgent", None, None, None, 2),
    ]


def test_repair_with_null_parts_cost_counts_toward_headline_total_only(spark):
    measures_df = repair_panels.repair_measures(
        make_raw_df(spark, REPAIRS, [{"labor_cost_usd": 100}])
    )
    headline = collect_single_row(repair_panels.repair_headline(measures_df))
    assert headline == {"avg_mttr_hours": None, "total_repair_cost": 100}
    assert values(repair_panels.cost_kpis(measures_df), "total_spend", "avg_cost") == [
        (0, None)
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), ["a", "b", "c"]),
        (Selection(components=[]), []),
        (Selection(severities=[]), []),
        (Selection(components=["b", "x"]), ["b"]),
        (Selection(start=datetime(2024, 1, 2)), ["b", "c"]),
        (Selection(end=datetime(2024, 1, 2)), ["a", "b"]),
    ],
)
def test_select_faults_applies_filters(spark, selection, expected):
    event_times = {
        "a": "2024-01-01",
        "b": "2024-01-02",
        "c": "2024-01-02T00:00:01",
        "undated": None,
    }
    rows = [
        {"component": name, "occurred_at": ts, "severity": "low"}
        for name, ts in event_times.items()
    ]
    assert (
        values(select_faults(make_raw_df(spark, FAULTS, rows), selection), "component")
        == expected
    )


@pytest.mark.parametrize("components", [3, 1_500])
def test_select_repairs_handles_low_and_high_component_cardinality(spark, components):
    faults_df = make_raw_df(
        spark, FAULTS, [{}, *({"component": str(n)} for n in range(components))]
    )
    repairs_df = make_raw_df(
        spark, REPAIRS, [{}, *({"component": str(n)} for n in range(-5, components))]
    )
    assert select_repairs(repairs_df, faults_df).count() == components
