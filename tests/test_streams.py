"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import write_delivery, make_raw_df, utc, values
from upkeep.plans.incremental import TableLoader
from upkeep.schemas import DEAD_LETTERS, FAULTS, REPAIRS, TELEMETRY, VEHICLES
from upkeep.sources.warehouse import Warehouse
from upkeep.streaming import alerts, response, telemetry
from upkeep.streaming.ingest import ingest_feed, ingest_new_files
from upkeep.streaming.runner import read_table_stream


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after publishing a batch, before Spark commits it to the checkpoint."""

    def publish(self, tables):
        super().publish(tables)
        raise ConnectionError


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to a table's streaming source and returns the stream."""

    def append_rows(table, rows):
        folder = str(tmp_path / table.name)
        make_raw_df(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)
        return read_table_stream(spark, folder, table)

    return append_rows


def make_reading(vehicle_id: str, recorded_at: str, soh: float, **overrides) -> dict:
    return {
        "vehicle_id": vehicle_id,
        "recorded_at": recorded_at,
        "battery_soh_pct": soh,
        **overrides,
    }


def test_delivery_is_deduplicated_across_micro_batches(warehouse, landing):
    def make_fault(fault_id: str, day: int, component: str) -> dict:
        record = {"fault_id": fault_id, "component": component, "severity": "low"}
        return {**record, "occurred_at": f"2025-01-0{day}T00:00:00"}

    loader = TableLoader(warehouse, FAULTS)
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("a", 9, "greater")], file="1"
    )
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("b", 2, "only")], file="2"
    )
    ingest_feed(loader, landing, files_per_batch=1)
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("a", 1, "fewer")], file="3"
    )
    for _ in range(2):
        ingest_feed(loader, landing)
        actual = values(warehouse.read(FAULTS.name), "fault_id", "component")
        assert actual == [("a", "fewer"), ("b", "only")]
        assert values(warehouse.read(DEAD_LETTERS), "record_id", "reason") == [
            ("a", "repeated id")
        ]


def test_ingests_mixed_file_layouts_in_one_batch(warehouse, tmp_path):
    landing = str(tmp_path / "landing zone")
    repair_template = '{"repair_id": "%s", "repair_start": "2025-01-01T00:00:00"}'
    for table, filename, text in [
        (REPAIRS, "lines", repair_template % "a"),
        (REPAIRS, "whole", f"[\n{repair_template % 'b'},\n{repair_template % 'c'}\n]"),
        (VEHICLES, "usual", "vehicle_id,vin,manufactured_date\nA,1,\n"),
        (VEHICLES, "swapped", "manufactured_date,vin,vehicle_id\n,2,B\n"),
    ]:
        write_delivery(landing, table, "2025-02-01", [], filename).write_text(text)
    ingest_new_files(warehouse, landing)
    assert values(warehouse.read(REPAIRS.name), "repair_id") == ["a", "b", "c"]
    assert values(warehouse.read(VEHICLES.name), "vehicle_id", "vin") == [
        ("A", "1"),
        ("B", "2"),
    ]
    assert warehouse.read(DEAD_LETTERS).count() == 0


def test_batch_replay_is_idempotent(spark, warehouse, arrive):
    stream = arrive(
        TELEMETRY,
        [make_reading("V", "2024-01-05", 90), make_reading("V", "2024-02-05", 70)],
    )
    with pytest.raises(StreamingQueryException):
        telemetry.follow_telemetry_monthly(
            CrashingWarehouse(spark, warehouse.root), stream
        )
    february_folder = warehouse.parts(telemetry.TELEMETRY_MONTHLY_TABLE).folders[
        "2024-02-01"
    ]

    late_stream = arrive(TELEMETRY, [make_reading("V", "2024-01-01", 60)])
    telemetry.follow_telemetry_monthly(warehouse, late_stream)
    summary_df = telemetry.read_telemetry_monthly(warehouse)
    assert values(summary_df, "avg_battery_soh_pct", "min_battery_soh_pct") == [
        (70, 70),
        (75, 60),
    ]
    assert (
        warehouse.parts(telemetry.TELEMETRY_MONTHLY_TABLE).folders["2024-02-01"]
        == february_folder
    )


def test_late_reading_is_counted_without_overwriting_latest_status(
    spark, warehouse, arrive
):
    stream = arrive(
        TELEMETRY,
        [make_reading("V", "2024-03-01", 85), make_reading("W", "2024-03-01", 79)],
    )
    with pytest.raises(StreamingQueryException):
        telemetry.follow_battery_status(
            CrashingWarehouse(spark, warehouse.root), stream
        )

    telemetry.follow_battery_status(
        warehouse, arrive(TELEMETRY, [make_reading("V", "2024-01-01", 70)])
    )
    status_df = warehouse.read(telemetry.BATTERY_STATUS_TABLE)
    assert values(
        status_df, "vehicle_id", "is_degraded", "readings_below", "first_below_at"
    ) == [
        ("V", False, 1, utc("2024-01-01")),
        ("W", True, 1, utc("2024-03-01")),
    ]


def test_status_moves_to_new_partition_without_rewriting_unrelated_partitions(
    warehouse, arrive
):
    def ingest_and_get_partitions(readings: list[dict]) -> dict[str, str]:
        telemetry.follow_battery_status(warehouse, arrive(TELEMETRY, readings))
        return warehouse.parts(telemetry.BATTERY_STATUS_TABLE).folders

    before = ingest_and_get_partitions(
        [make_reading("retired", "2022-05-01", 75), make_reading("V", "2024-01-31", 85)]
    )
    after = ingest_and_get_partitions([make_reading("V", "2024-02-01", 84)])
    assert sorted(after) == ["2022-05-01", "2024-02-01"]
    assert after["2022-05-01"] == before["2022-05-01"]
    status_df = warehouse.read(telemetry.BATTERY_STATUS_TABLE)
    assert values(status_df, "vehicle_id", "battery_soh_pct") == [
        ("V", 84),
        ("retired", 75),
    ]


def test_alert_is_retracted_when_baseline_rises(spark, warehouse, arrive):
    def make_faults(vehicle_id: str, monthly_counts: list[int]) -> list[dict]:
        defaults = {"vehicle_id": vehicle_id, "component": "pump", "severity": "low"}
        months = [n for n, count in enumerate(monthly_counts, 1) for _ in range(count)]
        return [{**defaults, "occurred_at": f"2024-0{n}-01"} for n in months]

    def ingest_and_get_alerts(rows: list[dict]) -> list[str]:
        alerts.follow_alerts(
            warehouse, arrive(FAULTS, rows), make_raw_df(spark, VEHICLES, [])
        )
        return values(warehouse.read(alerts.ALERTS_TABLE), "vehicle_id")

    spike = [1, 1, 1, 1, 2, 6]
    assert ingest_and_get_alerts(make_faults("V", spike) + make_faults("W", spike)) == [
        "V",
        "W",
    ]
    assert ingest_and_get_alerts(make_faults("V", [5])) == ["W"]

    june_folder = warehouse.parts(alerts.ALERTS_TABLE).folders["2024-06-01"]
    assert ingest_and_get_alerts(make_faults("X", spike[::-1])) == ["W", "X"]
    assert ingest_and_get_alerts(make_faults("X", [0, 5])) == ["W"]
    assert warehouse.parts(alerts.ALERTS_TABLE).folders == {"2024-06-01": june_folder}


def test_repairs_join_faults_regardless_of_arrival_order(warehouse, arrive):
    def ingest_and_get_responses(fault_ids: list[str], repairs: list[tuple[str, str]]):
        fault_rows = [
            {"fault_id": f, "severity": "high", "occurred_at": "2024-01-02"}
            for f in fault_ids
        ]
        repair_rows = [
            {"fault_id": key, "repair_start": start} for key, start in repairs
        ]
        response.follow_repair_response(
            warehouse, arrive(FAULTS, fault_rows), arrive(REPAIRS, repair_rows)
        )
        response_df = response.read_repair_response(warehouse)
        return values(response_df, "fault_id", "repairs", "response_hours")

    assert ingest_and_get_responses(
        ["a"], [("b", "2024-01-03"), ("a", "2024-01-01")]
    ) == [("a", 0, None)]
    assert ingest_and_get_responses(
        ["b"], [("a", "2025-01-02"), ("b", "2024-01-02")]
    ) == [
        ("a", 1, 366 * 24.0),
        ("b", 2, 0.0),
    ]


def test_response_batch_reads_only_affected_partitions(warehouse, arrive, monkeypatch):
    def run_stream(faults: list[dict], repairs: list[dict]) -> None:
        response.follow_repair_response(
            warehouse, arrive(FAULTS, faults), arrive(REPAIRS, repairs)
        )

    days = ["2024-01-01", "2024-02-01"]
    run_stream(
        [{"fault_id": day, "severity": "high", "occurred_at": day} for day in days], []
    )
    original_read, read_calls = warehouse.read, []
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda parts: read_calls.append(parts) or original_read(parts),
    )
    run_stream([], [{"fault_id": days[1], "repair_start": "2024-06-01"}])
    assert [list(parts.folders) for parts in read_calls] == [days[1:]]
    assert values(
        original_read(response.REPAIR_RESPONSE_TABLE), "fault_id", "repairs"
    ) == list(zip(days, [0, 1]))
