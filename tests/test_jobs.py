"""Tests for batch job behavior across multiple runs and on failure.

The malformed records in this module are synthetic test data.
"""

import os
from datetime import datetime

import pytest

from tests.support import (
    day,
    write_delivery,
    collect_single_row,
    make_raw_df,
    utc,
    values,
)
from upkeep.functions.frames import create_literal_df
from upkeep.operators.quality import Rule, evaluate_rules, rules_from_json
from upkeep.operators.selection import Selection
from upkeep.plans import checks, corrections, dashboard, live_marts
from upkeep.plans.etl_marts import refresh_etl_marts
from upkeep.plans.full_load import load_in_full
from upkeep.plans.guarded_append import append_if_valid
from upkeep.plans.incremental import (
    DEAD_LETTERS_STORED,
    WATERMARK_STORED,
    ROWS_STORED,
    TableLoader,
    load_incrementally,
    load_report,
)
from upkeep.plans.refresh import daily_refresh
from upkeep.schemas import (
    DEAD_LETTERS,
    FAULTS,
    QUARANTINE,
    REPAIRS,
    TELEMETRY,
    VEHICLES,
    WATERMARKS,
)
from upkeep.sources.landing import list_deliveries
from upkeep.sources.warehouse import Warehouse


def make_fault(fault_id: str, date: str, **overrides) -> dict:
    defaults = {"vehicle_id": "V", "component": "pump", "severity": "low"}
    return {
        **defaults,
        "fault_id": fault_id,
        "occurred_at": f"{date}T00:00:00",
        **overrides,
    }


def write_raw_table(warehouse, table, rows):
    warehouse.replace(table.name, make_raw_df(warehouse.spark, table, rows))


def read_stored_ids(warehouse, table=FAULTS):
    return values(warehouse.read(table.name), table.key)


def test_loads_only_records_after_watermark_and_never_lowers_it(warehouse, landing):
    def load(delivery_date: str, records: list[dict]):
        write_delivery(landing, FAULTS, delivery_date, records)
        TableLoader(warehouse, FAULTS).load_landed(landing)
        return values(warehouse.read(WATERMARKS), "last_loaded_at", "rows_loaded")

    first_batch = [make_fault("a", "2025-01-02"), make_fault("b", "2025-01-03")]
    second_batch = [
        make_fault("c", "2025-01-01"),
        make_fault("e", "2025-01-03"),
        make_fault("d", "2025-01-04"),
    ]
    assert load("2025-02-01", first_batch) == [(utc("2025-01-03"), 2)]
    assert load("2025-02-02", first_batch[1:] + second_batch) == [
        (utc("2025-01-04"), 1)
    ]
    assert load("2025-02-03", []) == [(utc("2025-01-04"), 0)]
    assert read_stored_ids(warehouse) == ["a", "b", "d"]

    assert values(corrections.backfill(warehouse, landing, FAULTS), "fault_id") == [
        "c",
        "e",
    ]
    assert corrections.backfill(warehouse, landing, FAULTS).count() == 0
    assert read_stored_ids(warehouse) == ["a", "b", "c", "d", "e"]
    assert values(warehouse.read(WATERMARKS), "last_loaded_at") == [utc("2025-01-04")]


@pytest.mark.parametrize("step", [DEAD_LETTERS_STORED, ROWS_STORED, WATERMARK_STORED])
def test_load_resumes_after_crash_at_any_step(spark, warehouse, landing, step):
    invalid_fault = make_fault("x", "2025-01-02", severity="?")
    write_delivery(
        landing,
        FAULTS,
        "2025-02-01",
        [make_fault("a", "2025-01-01")] * 3 + [invalid_fault, invalid_fault],
    )
    write_delivery(
        landing,
        FAULTS,
        "2025-02-02",
        [make_fault("a", "2025-01-05"), make_fault("b", "2025-01-05")],
    )

    def fail_at_step(_table, _delivery, current_step):
        if current_step == step:
            raise ConnectionError

    with pytest.raises(ConnectionError):
        TableLoader(warehouse, FAULTS, on_step=fail_at_step).load_landed(landing)
    assert read_stored_ids(warehouse) == ([] if step == DEAD_LETTERS_STORED else ["a"])
    assert warehouse.read(WATERMARKS).count() == (step == WATERMARK_STORED)

    TableLoader(Warehouse(spark, warehouse.root), FAULTS).load_landed(landing)
    assert read_stored_ids(warehouse) == ["a", "b"]
    dead_letter_ids = values(warehouse.read(DEAD_LETTERS), "letter_id")
    assert len(dead_letter_ids) == len(set(dead_letter_ids)) == 4
    report = values(
        load_report(warehouse), "rows_inserted", "rows_known", "rows_rejected"
    )
    assert report == [(1, 0, 4), (1, 1, 0)]


def test_reloading_old_delivery_is_idempotent(spark, warehouse, landing):
    write_delivery(
        landing,
        FAULTS,
        "2025-02-01",
        [make_fault("a", "2025-01-01"), make_fault("", "2025-01-01")],
    )
    write_delivery(landing, FAULTS, "2025-02-02", [make_fault("b", "2025-01-05")])
    loader = TableLoader(warehouse, FAULTS)
    loader.load_landed(landing)
    original_parts = warehouse.parts(FAULTS.name)
    loader.load_landed(landing)
    assert warehouse.parts(FAULTS.name) == original_parts

    loader.load(list_deliveries(spark, landing, FAULTS)[:1])
    assert read_stored_ids(warehouse) == ["a", "b"]
    assert values(warehouse.read(DEAD_LETTERS), "reason") == ["missing id"]
    assert values(warehouse.read(WATERMARKS), "last_loaded_at") == [utc("2025-01-05")]


@pytest.mark.parametrize("large_from", [0, 100], ids=["as large", "as small"])
def test_skips_existing_ids_regardless_of_sort_position(warehouse, landing, large_from):
    loader = TableLoader(warehouse, FAULTS, large_from=large_from)
    for day_of_month, ids in enumerate(["bd", "abcde"], 1):
        records = [make_fault(fault_id, f"2025-01-0{day_of_month}") for fault_id in ids]
        write_delivery(landing, FAULTS, f"2025-02-0{day_of_month}", records)
        loader.load_landed(landing)
    assert read_stored_ids(warehouse) == list("abcde")
    assert values(load_report(warehouse), "rows_inserted", "rows_known") == [
        (2, 0),
        (3, 2),
    ]


def test_incremental_load_of_backlog_matches_full_load(
    spark, warehouse, landing, tmp_path
):
    for day_of_month in range(10, 22):
        records = [
            make_fault(f"{day_of_month}{suffix}", f"2025-01-{day_of_month}")
            for suffix in "ab"
        ]
        write_delivery(landing, FAULTS, f"2025-02-{day_of_month}", records)
    full_load_warehouse = Warehouse(spark, str(tmp_path / "in_full"))
    load_in_full(full_load_warehouse, landing, datetime(2025, 3, 1))
    assert load_incrementally(warehouse, landing, datetime(2025, 3, 1)).count() == 12
    columns = [*FAULTS.fields, "loaded_at"]
    actual = values(warehouse.read(FAULTS.name), *columns)
    assert len(actual) == 24 and actual == values(
        full_load_warehouse.read(FAULTS.name), *columns
    )


def test_custom_initial_watermark_loads_older_history(warehouse, landing):
    write_delivery(
        landing,
        FAULTS,
        "2025-02-01",
        [make_fault("a", "1989-12-31"), make_fault("b", "1995-01-01")],
    )
    TableLoader(warehouse, FAULTS, first_mark=datetime(1990, 1, 1)).load_landed(landing)
    assert read_stored_ids(warehouse) == ["b"]


def test_file_added_to_loaded_delivery_is_not_treated_as_late(warehouse, landing):
    loader = TableLoader(warehouse, FAULTS)
    write_delivery(landing, FAULTS, "2025-02-01", [make_fault("a", "2025-01-09")])
    loader.load_landed(landing)
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("b", "2025-01-01")], file="straggler"
    )
    loader.load_landed(landing)
    assert read_stored_ids(warehouse) == ["a", "b"]
    assert values(load_report(warehouse), "rows_read", "rows_inserted") == [(2, 2)]


def test_overwritten_file_is_treated_as_new_delivery(warehouse, tmp_path):
    path = tmp_path / VEHICLES.loose_file
    for minute, lines in enumerate(["A,1,old,\nB,2,old,\n", "A,1,new,\nC,3,new,\n"]):
        path.write_text(f"vehicle_id,vin,model,manufactured_date\n{lines}")
        os.utime(path, (0, 1_700_000_000 + 60 * minute))
        load_incrementally(
            warehouse, str(tmp_path), run_time=datetime(2025, 1, 1, 0, minute)
        )
    assert values(
        warehouse.read(VEHICLES.name), "vehicle_id", "model", "loaded_at"
    ) == [
        ("A", "old", utc("2025-01-01T00:00")),
        ("B", "old", utc("2025-01-01T00:00")),
        ("C", "new", utc("2025-01-01T00:01")),
    ]


def test_full_load_keeps_latest_record_and_skips_tables_without_valid_rows(
    warehouse, landing
):
    write_raw_table(warehouse, FAULTS, [{"fault_id": "old"}])
    write_raw_table(warehouse, VEHICLES, [{"vehicle_id": "old"}])
    write_delivery(landing, FAULTS, "2025-02-01", [make_fault("a", "2025-13-01")])
    write_delivery(landing, VEHICLES, "2025-02-01", [{"vehicle_id": "A", "vin": "1"}])
    new_vins = {"A": "2", "B": "2", "C": ""}
    write_delivery(
        landing,
        VEHICLES,
        "2025-02-02",
        [{"vehicle_id": k, "vin": new_vins[k]} for k in new_vins],
    )

    for _ in range(2):
        load_in_full(warehouse, landing, datetime(2025, 3, 1))
        assert read_stored_ids(warehouse) == ["old"]
        vehicles = values(
            warehouse.read(VEHICLES.name), "vehicle_id", "vin", "loaded_at"
        )
        assert vehicles == [("A", "2", utc("2025-03-01"))]
        assert values(warehouse.read(QUARANTINE), "record_id", "reason") == [
            ("A", "repeated id"),
            ("B", "invalid vin"),
            ("C", "invalid vin"),
            ("a", "unreadable"),
        ]


def test_status_merge_rewrites_only_changed_partitions(spark, warehouse, landing):
    rows = [
        make_fault("a", "2023-01-01", resolved=False),
        make_fault("b", "2024-01-01", resolved=False),
    ]
    warehouse.replace(FAULTS.name, make_raw_df(spark, FAULTS, rows), by="fault_id")
    unchanged_partition = warehouse.parts(FAULTS.name).folders["a"]
    updates = [
        make_fault("b", "2025-01-01", resolved="true", component="fan"),
        make_fault("c", "2025-01-01"),
    ]
    write_delivery(landing, FAULTS, "2025-02-01", updates)

    for actions in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        merged_df = corrections.merge_fault_status(warehouse, landing)
        expected = zip("abc", ["pump"] * 3, [False, True, None], actions)
        assert values(
            merged_df, "fault_id", "component", "resolved", "merge_action"
        ) == list(expected)
        assert warehouse.parts(FAULTS.name).folders["a"] == unchanged_partition


def test_append_rejects_entire_batch_on_violation(spark, warehouse):
    def try_append(*vehicles):
        df = make_raw_df(
            spark, VEHICLES, [{"vehicle_id": key, "vin": vin} for key, vin in vehicles]
        )
        report = append_if_valid(warehouse, VEHICLES, df)
        return values(
            report.filter("violations > 0"), "column_name", "rule", "violations"
        )

    assert try_append(("A", "1")) == []
    assert try_append(("B", "2"), ("C", "1"), (None, "3")) == [
        ("vehicle_id", "not_null", 1),
        ("vin", "unique", 2),
    ]
    assert collect_single_row(warehouse.read(VEHICLES.name))["loaded_at"] is not None


def test_live_mart_recomputes_only_changed_months(warehouse, landing):
    def make_telemetry(date: str) -> dict:
        return {
            "telemetry_id": date,
            "vehicle_id": "V",
            "recorded_at": f"{date}T00:00:00",
        }

    def make_repair(fault_id: str, cost: int) -> dict:
        fields = {
            "repair_id": fault_id,
            "fault_id": fault_id,
            "repair_start": "2024-05-01T00:00:00",
        }
        return {**fields, "parts_cost_usd": cost, "labor_cost_usd": 0}

    def refresh_mart():
        mart = live_marts.update_vehicle_health(warehouse)
        rows = values(mart, "period_month", "total_fault_count", "total_repair_cost")
        return [(period.month, fault_count, cost) for period, fault_count, cost in rows]

    write_raw_table(
        warehouse,
        TELEMETRY,
        [make_telemetry("2024-01-05"), make_telemetry("2024-02-05")],
    )
    write_raw_table(
        warehouse,
        FAULTS,
        [make_fault("old", "2024-01-09"), make_fault("unreported", "2024-03-01")],
    )
    write_raw_table(warehouse, REPAIRS, [make_repair("early", 7)])
    assert refresh_mart() == [(1, 1, 0), (2, 0, 0)]
    february_partition = warehouse.parts(live_marts.LIVE_VEHICLE_HEALTH).folders[
        "2024-02-01"
    ]

    write_delivery(landing, TELEMETRY, "2024-06-01", [make_telemetry("2024-03-20")])
    write_delivery(landing, FAULTS, "2024-06-01", [make_fault("early", "2024-03-09")])
    write_delivery(landing, REPAIRS, "2024-06-01", [make_repair("old", 100)])
    load_incrementally(warehouse, landing)
    assert refresh_mart() == refresh_mart() == [(1, 1, 100), (2, 0, 0), (3, 2, 7)]
    assert (
        warehouse.parts(live_marts.LIVE_VEHICLE_HEALTH).folders["2024-02-01"]
        == february_partition
    )


def test_live_mart_is_rebuilt_when_source_is_replaced(warehouse):
    for date in ("2024-01-01", "2024-02-01"):
        write_raw_table(warehouse, FAULTS, [make_fault("a", date)])
        mart = live_marts.update_failure_rates(warehouse)
        assert values(mart, "period_month", "fault_count") == [(day(date), 1)]


def test_etl_mart_refresh_overwrites_previous_output(spark, warehouse, tmp_path):
    target = Warehouse(spark, str(tmp_path / "marts"))
    for faults, valid_count, rejected_count in (
        ([make_fault("a", "2024-01-01"), {}], 1, 1),
        ([], 0, 0),
    ):
        write_raw_table(warehouse, FAULTS, faults)
        refresh_etl_marts(target, source=warehouse)
        assert (
            target.read("etl_failure_rates").filter("updated_at IS NOT NULL").count()
            == valid_count
        )
        assert target.read("etl_failure_rates_refused").count() == rejected_count


def test_dashboard_refresh_is_atomic(warehouse, monkeypatch):
    def read_panel_counts():
        panels = ("severity_breakdown", "faults_by_component", "monthly_fault_trend")
        return [
            values(warehouse.read(dashboard.panel_table(name)), "faults")
            for name in panels
        ]

    def raise_connection_error(*_):
        raise ConnectionError

    write_raw_table(
        warehouse,
        FAULTS,
        [make_fault("a", "2024-01-01"), make_fault("b", "2024-01-01", component="fan")],
    )
    dashboard.refresh_dashboard(warehouse, Selection(components=["fan"]))
    assert read_panel_counts() == [[1]] * 3

    monkeypatch.setattr(
        dashboard.repair_panels, "cost_by_service_center", raise_connection_error
    )
    with pytest.raises(ConnectionError):
        dashboard.refresh_dashboard(warehouse)
    assert read_panel_counts() == [[1]] * 3


def test_failed_checks_abort_daily_refresh_only_in_strict_mode(warehouse, landing):
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("a", "2025-01-01", vehicle_id="")]
    )
    with pytest.raises(
        checks.QualityError, match="raw_fault_codes.vehicle_id not_null: 1"
    ):
        daily_refresh(warehouse, landing, strict=True)
    assert warehouse.read("raw_checks").count() == 17
    assert warehouse.find("etl_failure_rates") is None

    report = daily_refresh(warehouse, landing).filter("row_count > 0")
    assert values(report, "table_name", "row_count", "failed_checks") == [
        (FAULTS.name, 1, 1)
    ]
    assert warehouse.find("etl_failure_rates") is not None


def test_load_failure_aborts_downstream_stages(warehouse, landing):
    write_delivery(landing, FAULTS, "2025-02-01", []).write_text("no,header\n")
    with pytest.raises(ValueError, match="no column fault_id"):
        daily_refresh(warehouse, landing)
    assert warehouse.names() == []


def test_each_rule_type_counts_violations(spark):
    rows = [(0, 0), (1, 0), (1, 5), (1, None), (9, 0), (None, 0), (None, 0)]
    df = create_literal_df(spark, rows, "a int, b int")
    rules = rules_from_json("""[
            {"table": "t", "column": "a", "kind": "not_null"},
            {"table": "t", "column": "a", "kind": "unique"},
            {"table": "t", "column": "a", "kind": "accepted_values", "values": [1, 9]},
            {"table": "t", "column": "a", "kind": "positive"},
            {"table": "t", "column": "a", "kind": "range", "high": 1},
            {"table": "t", "column": "a", "kind": "after_start", "start": "b"},
            {"table": "t", "column": "*", "kind": "row_count", "low": 7, "high": 7}
        ]""")
    assert dict(values(evaluate_rules({"t": df}, rules), "rule", "violations")) == {
        "not_null": 2,
        "unique": 3,
        "accepted_values": 1,
        "positive": 1,
        "range": 1,
        "after_start": 2,
        "row_count": 0,
    }


def test_rejects_unknown_rule_type():
    with pytest.raises(ValueError, match="Unknown kind"):
        Rule("t", "a", "plausible")
