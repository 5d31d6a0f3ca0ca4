"""Tests for loading deliveries that suppliers rewrite, resend, append to or correct.

The corrupted records are synthetic.
"""

import os
from datetime import datetime

import pytest

from tests.support import day, write_delivery, make_raw_df, records, utc, values
from tests.test_jobs import make_fault, write_raw_table, read_stored_ids
from upkeep.plans import history, live_marts
from upkeep.plans.corrections import FAULT_CHANGES, merge_fault_status
from upkeep.plans.full_load import load_in_full
from upkeep.plans.incremental import (
    ROWS_STORED,
    TableLoader,
    load_incrementally,
    load_report,
    record_outcomes,
)
from upkeep.plans.replay import replay_corrections
from upkeep.schemas import (
    DEAD_LETTERS,
    FAULTS,
    REFUSED_CORRECTIONS,
    SKIPPED,
    VEHICLES,
    WATERMARKS,
)
from upkeep.sources.landing import MissingColumnError, read_feed
from upkeep.streaming.ingest import ingest_feed

INVALID_FAULT = make_fault("x", "2025-01-01", severity="?")


def test_rewritten_file_of_any_size_inserts_new_ids_without_deleting(
    warehouse, landing
):
    seen = set()
    for ids in ("ab", "cd", "e", "aefg"):
        write_delivery(
            landing,
            FAULTS,
            "2025-02-01",
            [INVALID_FAULT, *(make_fault(fault_id, "2025-01-01") for fault_id in ids)],
        )
        TableLoader(warehouse, FAULTS).load_landed(landing)
        seen.update(ids)
        assert read_stored_ids(warehouse) == sorted(seen)
    assert values(warehouse.read(DEAD_LETTERS), "record_id") == ["x"]
    report = values(load_report(warehouse), "rows_inserted", "rows_known", "rows_read")
    assert report == [(7, 2, 10)]


@pytest.mark.parametrize(
    "load", [TableLoader.load_landed, ingest_feed], ids=["batch", "stream"]
)
def test_late_arriving_file_in_old_delivery_is_append_only(warehouse, landing, load):
    write_delivery(landing, FAULTS, "2025-02-01", [make_fault("a", "2025-01-09")])
    write_delivery(
        landing,
        FAULTS,
        "2025-03-01",
        [make_fault("b", "2025-02-09"), make_fault("c", "2025-02-09")],
    )
    load(TableLoader(warehouse, FAULTS), landing)
    watermarks = records(warehouse.read(WATERMARKS))

    late_records = [
        make_fault("a", "2025-01-01", component="fan"),
        make_fault("d", "2025-01-20"),
    ]
    write_delivery(landing, FAULTS, "2025-02-01", late_records, file="straggler")
    load(TableLoader(warehouse, FAULTS), landing)
    assert values(warehouse.read(FAULTS.name), "component") == ["pump"] * 4
    assert records(warehouse.read(WATERMARKS)) == watermarks
    report = values(load_report(warehouse), "mark_after", "rows_inserted", "rows_known")
    assert report == [(utc("2025-01-20"), 2, 1), (utc("2025-02-09"), 2, 0)]

    write_delivery(
        landing,
        FAULTS,
        "2025-02-01",
        [make_fault("e", "2025-02-20")],
        file="from the future",
    )
    load(TableLoader(warehouse, FAULTS), landing)
    advanced_watermark = {**watermarks[0], "last_loaded_at": utc("2025-02-20")}
    assert records(warehouse.read(WATERMARKS)) == [advanced_watermark]


def test_stream_does_not_reopen_previously_rewritten_delivery(warehouse, landing):
    loader = TableLoader(warehouse, FAULTS)
    for fault_id in "ab":
        write_delivery(
            landing, FAULTS, "2025-02-01", [make_fault(fault_id, "2025-01-01")]
        )
        loader.load_landed(landing)
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("c", "2025-01-01")], file="straggler"
    )
    ingest_feed(loader, landing)
    assert read_stored_ids(warehouse) == ["a", "b", "c"]


def test_stream_loads_deliveries_in_order_regardless_of_file_mtime(warehouse, landing):
    for day_number in (1, 2):
        path = write_delivery(
            landing,
            FAULTS,
            f"2025-02-0{day_number}",
            [make_fault(day_number, f"2025-01-0{day_number}")],
        )
        os.utime(path, (0, 1_700_000_000 - day_number))
    ingest_feed(TableLoader(warehouse, FAULTS), landing, files_per_batch=1)
    assert read_stored_ids(warehouse) == ["1", "2"]


def test_late_arriving_vehicle_with_duplicate_vin_is_rejected(warehouse, landing):
    for delivery_date, vehicle_id in (
        ("2025-02-01", "B"),
        ("2025-03-01", "C"),
        ("2025-02-01", "A"),
    ):
        write_delivery(
            landing,
            VEHICLES,
            delivery_date,
            [{"vehicle_id": vehicle_id, "vin": vehicle_id == "C"}],
            vehicle_id,
        )
        TableLoader(warehouse, VEHICLES).load_landed(landing)
    assert read_stored_ids(warehouse, VEHICLES) == ["B", "C"]
    assert values(warehouse.read(DEAD_LETTERS), "record_id", "reason") == [
        ("A", "invalid vin")
    ]
    assert values(warehouse.read(WATERMARKS), "last_loaded_at") == [
        utc("2025-03-01T06:00")
    ]


@pytest.mark.parametrize("is_loose", [True, False], ids=["loose file", "dated folder"])
def test_loading_resent_content_is_idempotent(warehouse, tmp_path, is_loose):
    path = write_delivery(
        str(tmp_path),
        FAULTS,
        "2025-02-01",
        [make_fault("a", "2025-01-01"), make_fault("y", "?")],
    )
    for minute in range(3):
        resent_path = (
            tmp_path / FAULTS.loose_file
            if is_loose
            else path.with_stem(f"copy {minute}")
        )
        path = path.rename(resent_path)
        os.utime(path, (0, 1_700_000_000 + 60 * minute))
        assert (
            load_incrementally(warehouse, str(tmp_path), tables=[FAULTS]).count() == 1
        )
    assert [warehouse.read(name).count() for name in (FAULTS.name, DEAD_LETTERS)] == [
        1,
        1,
    ]
    assert warehouse.read(SKIPPED).count() == 0


def test_pending_watermark_is_committed_after_crash_without_new_data(
    warehouse, landing
):
    def crash_after_write(_table, _delivery, step):
        if step == ROWS_STORED:
            raise ConnectionError

    write_delivery(landing, FAULTS, "2025-02-01", [make_fault("a", "2025-01-01")])
    with pytest.raises(ConnectionError):
        TableLoader(warehouse, FAULTS, on_step=crash_after_write).load_landed(landing)
    TableLoader(warehouse, FAULTS).load_landed(landing)
    watermarks = values(warehouse.read(WATERMARKS), "last_loaded_at", "rows_loaded")
    assert watermarks == [(utc("2025-01-01"), 1)]


def test_load_fails_on_missing_column_and_resumes_after_fix(warehouse, landing):
    paths = [
        write_delivery(
            landing, FAULTS, f"2025-02-0{n}", [make_fault(n, f"2025-01-0{n}")]
        )
        for n in "123"
    ]
    valid_content = paths[1].read_text()
    paths[1].write_text(valid_content.replace("occurred_at", "when"))
    for load in (load_in_full, load_incrementally):
        with pytest.raises(
            MissingColumnError, match="fault_codes.*2025-02-02.* occurred_at"
        ):
            load(warehouse, landing)
    assert read_stored_ids(warehouse) == ["1"]

    paths[1].write_text(valid_content)
    assert values(load_incrementally(warehouse, landing), "rows_inserted") == [1, 1, 1]


def test_outcomes_and_live_marts_remain_correct_after_status_merge(warehouse, landing):
    write_delivery(
        landing,
        FAULTS,
        "2025-02-01",
        [make_fault(fault_id, "2025-01-01", resolved=0) for fault_id in "ab"],
    )
    TableLoader(warehouse, FAULTS).load_landed(landing)
    assert values(live_marts.update_failure_rates(warehouse), "resolved_count") == [0]

    write_delivery(
        landing, FAULTS, "2025-02-02", [make_fault("a", "2025-01-01", resolved=1)]
    )
    merge_fault_status(warehouse, landing)
    assert values(record_outcomes(warehouse), "outcome") == ["inserted"] * 2
    mart_df = live_marts.update_failure_rates(warehouse)
    assert values(mart_df, "fault_count", "resolved_count") == [(2, 1)]


def test_status_merge_rewrites_only_affected_files(spark, warehouse, landing):
    faults_df = make_raw_df(
        spark,
        FAULTS,
        [make_fault(fault_id, "2024-01-01", resolved=False) for fault_id in "abcd"],
    )
    warehouse.replace(FAULTS.name, faults_df.repartitionByRange(4, "fault_id"))
    parts_before = warehouse.parts(FAULTS.name)
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("b", "2025-01-01", resolved=1)]
    )
    assert values(merge_fault_status(warehouse, landing), "resolved") == [False] * 3 + [
        True
    ]

    parts_after = warehouse.parts(FAULTS.name)
    assert values(
        warehouse.read(parts_after.without(parts_before.folders)), "fault_id"
    ) == ["b"]
    (stale_dir,) = warehouse.stale_folders()
    assert values(spark.read.parquet(stale_dir), "fault_id", "resolved") == [
        ("b", False)
    ]


def test_status_merge_detects_changes_in_single_scan(
    spark, warehouse, landing, monkeypatch
):
    def capture_plan(name: str, df, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(name, df, **options)

    faults_df = make_raw_df(
        spark, FAULTS, [make_fault(fault_id, "2024-01-01") for fault_id in "abcdef"]
    )
    warehouse.replace(FAULTS.name, faults_df, by="fault_id")
    write_delivery(
        landing, FAULTS, "2025-02-01", [make_fault("b", "2025-01-01", resolved=1)]
    )
    plans, original_stage = {}, warehouse.stage
    monkeypatch.setattr(warehouse, "stage", capture_plan)
    merge_fault_status(warehouse, landing)
    assert (
        plans[FAULT_CHANGES].count(
            "ReadSchema: struct<fault_id:string,resolved:boolean>"
        )
        == 1
    )


def test_replaying_corrections_closes_dead_letters_idempotently(
    warehouse, landing, tmp_path
):
    invalid_records = [
        make_fault(fault_id, "2025-01-09", severity="?")
        for fault_id in ("a", "a", "b", "c", "d", "")
    ]
    write_delivery(
        landing, FAULTS, "2025-02-01", [*invalid_records, make_fault("b", "2025-01-08")]
    )
    TableLoader(warehouse, FAULTS).load_landed(landing)
    watermarks = records(warehouse.read(WATERMARKS))
    corrections_dir = str(tmp_path / "corrections")
    first_batch = [
        make_fault(fault_id, "1999-01-01") for fault_id in ("a", "b", "unknown", "")
    ] + [make_fault("c", "?")]
    write_delivery(corrections_dir, FAULTS, "2025-03-01", first_batch)
    write_delivery(
        corrections_dir,
        FAULTS,
        "2025-03-02",
        [make_fault(fault_id, "", occurred_at="") for fault_id in "ac"],
    )

    for _ in range(2):
        dead_letters_df = replay_corrections(warehouse, corrections_dir)
        assert values(
            dead_letters_df,
            "record_id",
            "status",
            "closed_at",
            "event_time",
            "table_rows",
        ) == [
            *[("a", "replayed", utc("2025-03-01T06:00"), utc("1999-01-01"), 3)] * 2,
            ("b", "superseded", utc("2025-03-01T06:00"), utc("2025-01-08"), 3),
            ("c", "replayed", utc("2025-03-02T06:00"), None, 3),
            ("d", "open", None, None, 3),
            (None, "open", None, None, 3),
        ]
        assert values(warehouse.read(REFUSED_CORRECTIONS), "record_id", "reason") == [
            ("a", "no open letter"),
            ("c", "unreadable"),
            ("unknown", "no open letter"),
            (None, "no open letter"),
        ]
    assert records(warehouse.read(WATERMARKS)) == watermarks


def test_vehicle_history_tracks_fleet_changes_and_recovers_from_failure(
    warehouse, landing, monkeypatch
):
    def write_vehicle_update(delivery_date: str, fleet_id: str | None) -> None:
        record = {
            "vehicle_id": "A",
            "vin": "1",
            "fleet_id": fleet_id,
            "odometer_km": delivery_date[-1],
        }
        write_delivery(landing, VEHICLES, delivery_date, [record])

    def raise_connection_error(*_):
        raise ConnectionError

    write_raw_table(
        warehouse, VEHICLES, [{"vehicle_id": "A", "vin": "1", "fleet_id": "north"}]
    )
    for day_number, fleet_id in enumerate(["north", None, "north"], 1):
        write_vehicle_update(f"2025-02-0{day_number}", fleet_id)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(history, "next_versions", raise_connection_error)
        history.update_vehicle_history(warehouse, landing)
    assert values(warehouse.read(history.VEHICLE_HISTORY), "is_current") == [True]

    for _ in range(2):
        versions_df = history.update_vehicle_history(warehouse, landing)
        assert values(
            versions_df, "version_no", "fleet_id", "valid_from", "valid_to"
        ) == [
            (1, "north", None, day("2025-02-02")),
            (2, None, day("2025-02-02"), day("2025-02-03")),
            (3, "north", day("2025-02-03"), None),
        ]
    stale_updates_df = read_feed(warehouse.spark, landing, VEHICLES).filter(
        "fleet_id IS NULL"
    )
    assert values(
        history.next_versions(versions_df.filter("is_current"), stale_updates_df),
        "version_no",
    ) == [3]


def test_driver_makes_no_per_file_py4j_calls(spark, warehouse, landing, monkeypatch):
    gateway = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = gateway.send_command

    def capture_command(command: str, **options):
        calls.append(command)
        return original_send_command(command, **options)

    monkeypatch.setattr(gateway, "send_command", capture_command)
    for i in range(2_000):
        write_delivery(
            landing,
            FAULTS,
            "2025-02-01",
            [make_fault(f"{i}", "2025-01-01")],
            f"file{i}",
        )
    TableLoader(warehouse, FAULTS, datetime(2025, 2, 1)).load_landed(landing)
    assert calls and not any(
        ".csv" in call.replace(FAULTS.loose_file, "") for call in calls
    )
    assert sum("\ngetPath\n" in call for call in calls) < 50
    assert warehouse.read(FAULTS.name).count() == 2_000
