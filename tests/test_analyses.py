"""Boundary tests for reliability analyses and audits, using cases with known results."""

from decimal import Decimal

from pyspark.sql.functions import col

from tests.support import day, collect_single_row, make_raw_df, utc, values
from upkeep.functions.frames import create_literal_df
from upkeep.operators import integrity, summaries, vehicle_health, workshop
from upkeep.operators.display import display_cells
from upkeep.operators.episodes import fault_episodes
from upkeep.operators.failure_rates import failure_rates_mart
from upkeep.operators.fault_panels import fault_measures
from upkeep.operators.staging import (
    stage_faults,
    stage_repairs,
    stage_telemetry,
    stage_vehicles,
)
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY, VEHICLES

DEFAULT_FIELDS = {"vehicle_id": "V", "component": "pump", "severity": "low"}


def make_fault(occurred_at: str, **overrides) -> dict:
    return {**DEFAULT_FIELDS, "occurred_at": occurred_at, **overrides}


def make_repair(end: str, **overrides) -> dict:
    return {
        **DEFAULT_FIELDS,
        "repair_start": "2024-01-01",
        "repair_end": end,
        "mttr_hours": 1,
        **overrides,
    }


def make_snapshot(recorded_at: str, **overrides) -> dict:
    return {
        "vehicle_id": "V",
        "recorded_at": recorded_at,
        "battery_soh_pct": 90,
        **overrides,
    }


def make_staged_faults(spark, *rows: dict):
    return stage_faults(make_raw_df(spark, FAULTS, rows))


def make_staged_repairs(spark, *rows: dict):
    return stage_repairs(make_raw_df(spark, REPAIRS, rows))


def make_staged_telemetry(spark, *rows: dict):
    return stage_telemetry(make_raw_df(spark, TELEMETRY, rows))


def test_comeback_window_excludes_repair_end_and_includes_720_hours(spark):
    recurrence_times = {
        "at its end": "2024-03-01",
        "just after": "2024-03-01T00:00:00.000001",
        "exactly 720 hours": "2024-03-31",
        "just too late": "2024-03-31T00:00:00.000001",
    }
    comebacks_df = workshop.repair_comebacks(
        make_staged_repairs(
            spark,
            *(make_repair("2024-03-01", component=name) for name in recurrence_times),
        ),
        make_staged_faults(
            spark,
            *(make_fault(ts, component=name) for name, ts in recurrence_times.items()),
        ),
    )
    assert values(comebacks_df.filter("comebacks = 1"), "component") == [
        "exactly 720 hours",
        "just after",
    ]


def test_fault_stays_in_backlog_until_repair_ends_at_or_after_occurrence(spark):
    repair_ends = [
        ("a", "2024-01-05"),
        ("a", "2024-03-01"),
        ("a", "2024-05-01"),
        ("b", "2024-01-10"),
    ]
    backlog_df = workshop.unrepaired_backlog(
        make_staged_faults(
            spark, *(make_fault("2024-01-10", fault_id=fault_id) for fault_id in "abc")
        ),
        make_staged_repairs(
            spark,
            *(make_repair(end, fault_id=fault_id) for fault_id, end in repair_ends),
        ),
    )
    assert values(backlog_df, "period_month", "opened", "repaired", "backlog") == [
        (day("2024-01-01"), 3, 1, 2),
        (day("2024-02-01"), 0, 0, 2),
        (day("2024-03-01"), 0, 1, 1),
    ]


def test_episode_groups_faults_with_gaps_up_to_24_hours(spark):
    costs = {"fault_id": "a", "parts_cost_usd": 5, "labor_cost_usd": 2}
    episodes_df = fault_episodes(
        make_staged_faults(
            spark,
            make_fault("2024-01-01T23:00", fault_id="a", resolved=False),
            make_fault("2024-01-01T23:00", severity="medium"),
            make_fault("2024-01-02T23:00", severity="high", resolved=True),
            make_fault("2024-01-03T23:00"),
            make_fault("2024-01-04T23:00:00.000001"),
        ),
        make_staged_repairs(
            spark,
            make_repair("2024-02-01", **costs),
            make_repair("2024-02-01", fault_id="a"),
        ),
    )
    assert values(episodes_df, *episodes_df.columns[3:]) == [
        (utc("2024-01-03T23:00"), 4, 1, "high", 2, 7),
        (utc("2024-01-04T23:00:00.000001"), 1, 0, "low", 0, 0),
    ]


def test_software_version_without_faults_has_zero_rate(spark):
    reports = [("2024-01-05", "good"), ("2024-02-01", "bad"), ("2024-02-09", "bad")]
    rates_df = workshop.software_fault_rates(
        make_staged_faults(spark, make_fault("2024-01-01"), make_fault("2024-02-01")),
        make_staged_telemetry(
            spark,
            *(make_snapshot(ts, ota_version=version) for ts, version in reports * 2),
        ),
    )
    assert values(
        rates_df, "ota_version", "faults", "vehicle_weeks", "faults_per_1000_weeks"
    ) == [
        ("bad", 1, 2, 500.0),
        ("good", 0, 1, 0.0),
        (None, 1, None, None),
    ]


def test_failure_rates_mart_aggregates_severity_status_and_age_in_whole_years(spark):
    vehicles_df = make_raw_df(
        spark, VEHICLES, [{"vehicle_id": "V", "manufactured_date": "2020-01-15"}]
    )
    rows = [
        make_fault("2024-01-14T23:59:59", severity="critical", resolved=True),
        make_fault("2024-01-15", resolved=False),
        make_fault("2024-01-31T23:59:59"),
    ]
    row = collect_single_row(
        failure_rates_mart(
            make_staged_faults(spark, *rows), stage_vehicles(vehicles_df)
        )
    )
    assert list(row.values())[5:] == [
        3,
        1,
        0,
        0,
        2,
        1,
        1,
        Decimal("33.33"),
        Decimal("3.7"),
    ]


def test_mart_reconciliation_reports_mismatch_for_invalid_fault(spark):
    snapshots = [make_snapshot("2024-01-01"), make_snapshot("2024-02-01")]
    faults = [make_fault("2024-01-02"), make_fault("2024-02-02", severity="urgent")]
    raw_dfs = (
        make_raw_df(spark, TELEMETRY, snapshots),
        make_raw_df(spark, FAULTS, faults),
        make_raw_df(spark, REPAIRS, []),
    )
    staged_dfs = (
        make_staged_telemetry(spark, *snapshots),
        make_staged_faults(spark, *faults),
        make_staged_repairs(spark),
    )
    mismatches_df = vehicle_health.reconcile_marts(
        vehicle_health.etl_vehicle_health(*raw_dfs),
        vehicle_health.vehicle_health_mart(*staged_dfs),
    )
    assert values(mismatches_df, "period_month") == [day("2024-02-01")]


def test_fleet_battery_health_weights_vehicles_equally(spark):
    readings = [make_snapshot("2024-01-01", battery_soh_pct=80)] * 3
    readings.append(
        make_snapshot("2024-01-01", vehicle_id="W", battery_soh_pct="79.98")
    )
    health_df = vehicle_health.vehicle_health_mart(
        make_staged_telemetry(spark, *readings),
        make_staged_faults(spark, make_fault("2024-01-09")),
        make_staged_repairs(spark),
    )
    vehicles_df = make_raw_df(
        spark,
        VEHICLES,
        [{"vehicle_id": vehicle_id, "fleet_id": "north"} for vehicle_id in "VW"],
    )
    scorecard_df = vehicle_health.fleet_scorecard(
        health_df, stage_vehicles(vehicles_df)
    )
    metric_columns = (
        "vehicles",
        "degraded_vehicles",
        "avg_battery_soh_pct",
        "faults_per_vehicle",
    )
    assert values(scorecard_df, *metric_columns) == [(2, 1, 79.99, 0.5)]


def test_fault_cube_counts_distinct_vehicles_across_months(spark):
    measures_df = fault_measures(
        make_raw_df(spark, FAULTS, [make_fault("2024-01-31"), make_fault("2024-02-01")])
    )
    cube_df = summaries.build_fault_cube(measures_df)
    assert values(cube_df, "faults", "vehicles") == [(1, 1)] * 8 + [(2, 1)] * 4


def test_null_foreign_key_is_not_counted_as_orphan(spark):
    ids_by_table = {
        VEHICLES: ["V"],
        FAULTS: ["V", "v", "v", "V ", None],
        REPAIRS: [],
        TELEMETRY: [],
    }
    tables = {
        t.name: make_raw_df(spark, t, [{"vehicle_id": key} for key in ids])
        for t, ids in ids_by_table.items()
    }
    audit_df = integrity.count_orphan_references(tables).filter("total_rows > 0")
    assert values(audit_df, *audit_df.columns) == [
        (FAULTS.name, "vehicle_id", 5, 1, 3, 2)
    ]


def test_duplicate_events_must_match_on_all_columns_except_id(spark):
    rows = [make_fault("2024-01-01", fault_id=fault_id) for fault_id in "cab"]
    rows += [
        make_fault("2024-01-01", resolved=True),
        make_fault(None),
        make_fault(None),
    ]
    duplicates_df = integrity.find_duplicate_events(
        make_raw_df(spark, FAULTS, rows), FAULTS
    )
    assert values(duplicates_df, "first_id", "last_id", "copies") == [("a", "c", 3)]


def test_display_values_round_half_to_even_without_negative_zero(spark):
    amounts = [2.5, 3.5, -0.04, -86.0, 1234567.25, 0.1 + 0.05, None]
    df = create_literal_df(spark, list(enumerate(amounts)), "n int, avg_cost double")
    df = df.withColumn("mttr_hours", col("avg_cost"))
    cells_df = display_cells("panel", df, col("n"), ["avg_cost", "mttr_hours"])
    formatted = [text for *_, text in values(cells_df, "field", "item", "display")]
    assert formatted[:7] == ["$2", "$4", "$0", "$-86", "$1,234,567", "$0", None]
    expected_hours = [
        f"{text} hrs" for text in ("2.5", "3.5", "0.0", "-86.0", "1234567.2", "0.2")
    ]
    assert formatted[7:] == [*expected_hours, None]
