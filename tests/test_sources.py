"""Tests for landing files, warehouse tables, exports and JDBC databases.

The corrupt files and the password in this module are synthetic test data.
"""

import gzip
import json
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import assert_same_rows, write_delivery, make_raw_df, records, values
from upkeep.schemas import FAULTS, REPAIRS, VEHICLES
from upkeep.session import run_in_parallel
from upkeep.sources.database import Database, embedded_database
from upkeep.sources.exports import export_table, read_export
from upkeep.sources.landing import read_feed
from upkeep.sources.scratch import SHARED_FOLDER_SETTING, materialize, scratch_space
from upkeep.sources.warehouse import Parts, Warehouse

EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    "one\r\ntwo\nthree\r",
    "  padded ",
    "点検 🔧",
    "#",
    "x" * 40_000,
]


def land(landing, table, filename: str, content: bytes) -> None:
    folder = Path(landing, table.feed, "delivered_on=2025-01-01")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / filename).write_bytes(content)


def failing(rows):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return rows.filter(expr("assert_true(rand() < 0, 'broken on purpose') IS NULL"))


def test_each_csv_file_is_parsed_with_its_own_header(spark, landing):
    land(landing, VEHICLES, "a.csv", b"vehicle_id,vin,odometer_km\nA,1,10\n")
    land(
        landing,
        VEHICLES,
        "b [1].csv",
        b"\xef\xbb\xbfodometer_km,a.note,vehicle_id\r\n20,x,B\r\n",
    )
    land(landing, VEHICLES, "c.csv.gz", gzip.compress(b"vin,vehicle_id\n3,C\n"))
    land(landing, VEHICLES, "empty.csv", b"")
    land(landing, VEHICLES, "_unfinished.csv", b"vehicle_id\nD\n")
    assert values(
        read_feed(spark, landing, VEHICLES), "vehicle_id", "vin", "odometer_km"
    ) == [
        ("A", "1", 10),
        ("B", None, 20),
        ("C", "3", None),
    ]


def test_missing_key_column_raises(spark, landing):
    land(landing, VEHICLES, "a.csv", b"A,1,10\n")
    with pytest.raises(ValueError, match="no column vehicle_id"):
        read_feed(spark, landing, VEHICLES)


def test_missing_landing_folder_raises(spark, landing):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, landing, VEHICLES)


@pytest.mark.parametrize(
    ("model", "is_split"), [('one, "line"', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_multiline(spark, landing, model, is_split):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    vehicles = [{"vehicle_id": f"{i:03d}", "model": model} for i in range(200)]
    write_delivery(landing, VEHICLES, "2025-01-01", vehicles)

    feed_df = read_feed(session, landing, VEHICLES).filter("is_readable")
    assert_same_rows(feed_df.select("vehicle_id", "model"), vehicles)
    assert (feed_df.rdd.getNumPartitions() > 1) == is_split


@pytest.mark.parametrize("block_bytes", ["16", "128m"])
@pytest.mark.parametrize(
    "last", [b"", b'E,5,"two\nlines"\rF,6,m'], ids=["by lines", "spanning"]
)
def test_mixed_line_endings_parse_consistently_in_all_read_modes(
    spark, landing, block_bytes, last
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    lines = b"\r\n" * 20 + b"vehicle_id,vin,model\r\nA,1,m\r\nB,2,m\nC,3,m\n\nD,4,m\r\n"
    land(landing, VEHICLES, "a.csv", lines + last)
    expected_models = ["m"] * 4 + ["m", "two\nlines"] * bool(last)
    actual = values(read_feed(session, landing, VEHICLES), "model", "is_readable")
    assert actual == [(model, True) for model in expected_models]


def test_unclosed_quote_invalidates_one_record_and_other_files_still_split(
    spark, landing
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    malformed_csv = b'vehicle_id,vin,model\nA,1,m\nB,2,"oops\nC,3,m\nD,4,17" rim\n'
    land(landing, VEHICLES, "a.csv", malformed_csv)
    land(landing, VEHICLES, "b.csv", b"vehicle_id,vin,model\n" + b"Z,0,m\n" * 300)
    feed_df = read_feed(session, landing, VEHICLES).withColumn(
        "task", spark_partition_id()
    )
    actual = values(feed_df, "vehicle_id", "is_readable", "task")
    assert [row[:2] for row in actual] == [
        (key, key != "B") for key in "ABCD" + "Z" * 300
    ]
    assert len({partition_id for *_, partition_id in actual[4:]}) > 1


def test_invalid_utf8_bytes_are_replaced_in_all_read_modes(spark, landing):
    land(landing, VEHICLES, "a.csv", b"vehicle_id,model\nA,caf\xe9\n")
    land(landing, VEHICLES, "b.csv", b'vehicle_id,model\nB,"caf\xe9\n"\n')
    assert values(read_feed(spark, landing, VEHICLES), "model") == [
        "caf\ufffd",
        "caf\ufffd\n",
    ]


def test_file_arriving_after_listing_is_excluded_from_current_read(spark, landing):
    def materialize_then_add_file(listing_df):
        materialized_df = materialize(listing_df)
        land(landing, VEHICLES, "b.csv", b"vin,vehicle_id\n2,B\n")
        return materialized_df

    land(landing, VEHICLES, "a.csv", b"vehicle_id,vin\nA,1\n")
    assert values(
        read_feed(spark, landing, VEHICLES, store=materialize_then_add_file),
        "vehicle_id",
    ) == ["A"]


def test_detects_file_layout_with_long_header_or_leading_whitespace(spark, landing):
    land(landing, VEHICLES, "a.csv", b"x" * 50_000 + b",vehicle_id\n1,A\n")
    land(
        landing,
        REPAIRS,
        "a.json",
        b" \n" * 50_000 + b'[{"repair_id": "A"}, {"repair_id": "B"}]',
    )
    assert values(read_feed(spark, landing, VEHICLES), "vehicle_id") == ["A"]
    assert values(read_feed(spark, landing, REPAIRS), "repair_id") == ["A", "B"]


@pytest.mark.parametrize("indent", [None, 2], ids=["one line", "pretty"])
def test_json_array_elements_are_validated_independently(spark, landing, indent):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "30")
    hours = {"A": 1, "B": float("nan"), "C{,}": 3, "D": 4}
    array = json.dumps(
        [{"repair_id": k, "mttr_hours": h} for k, h in hours.items()], indent=indent
    )
    land(landing, REPAIRS, "a.json", array[:-9].encode("utf-8-sig"))
    actual = values(read_feed(session, landing, REPAIRS), "repair_id", "is_readable")
    assert actual == [("A", True), ("C{,}", True), (None, False), (None, False)]


def test_malformed_line_or_field_invalidates_only_its_record(spark, landing):
    land(
        landing,
        VEHICLES,
        "a.csv",
        b"vehicle_id,odometer_km,vin\nA,1\nB,1,x,y\nC,far,z\nD,4,w\n",
    )
    feed_df = read_feed(spark, landing, VEHICLES)
    assert values(feed_df, "vehicle_id", "vin", "is_readable", "record_data") == [
        ("A", None, False, "A,1"),
        ("B", "x", False, "B,1,x,y"),
        ("C", "z", False, '{"vehicle_id":"C","odometer_km":"far","vin":"z"}'),
        ("D", "w", True, '{"vehicle_id":"D","odometer_km":"4","vin":"w"}'),
    ]
    assert values(feed_df.filter("is_readable"), "vehicle_id") == ["D"]


def test_reads_json_arrays_and_json_lines_in_one_delivery(spark, landing):
    array = [
        {"repair_id": "A", "mttr_hours": 1.005},
        {"repair_id": "B", "mttr_hours": "?"},
    ]
    land(
        landing, REPAIRS, "array.json", json.dumps([*array, 7, None], indent=2).encode()
    )
    land(
        landing,
        REPAIRS,
        "lines.json",
        b'{"repair_id": "C"}\n\n{"repair\n{"repair_id": 5}\n',
    )
    land(landing, REPAIRS, "no_array.json", b'[1]\n{"repair_id": "D"}\n')
    land(landing, REPAIRS, "nothing.json", b" [ ] ")
    assert values(
        read_feed(spark, landing, REPAIRS), "repair_id", "mttr_hours", "is_readable"
    ) == [
        ("5", None, True),
        ("A", Decimal("1.01"), True),
        ("B", None, False),
        ("C", None, True),
        ("D", None, True),
        *[(None, None, False)] * 4,
    ]


@pytest.mark.parametrize(("table", "file_format"), [(FAULTS, "csv"), (REPAIRS, "json")])
def test_export_round_trips_through_both_readers(
    spark, tmp_path, landing, table, file_format
):
    times = dict.fromkeys(["occurred_at", "repair_start"], "2023-11-05T04:00:00.000001")
    df = make_raw_df(
        spark,
        table,
        [{}, *({"component": text, **times} for text in EDGE_CASE_STRINGS)],
    )
    expected = records(df.drop("loaded_at"))

    folder = export_table(df, table, str(tmp_path / "export"), file_format)
    assert_same_rows(
        read_export(spark, table, str(tmp_path / "export"), file_format), expected
    )
    shutil.copytree(folder, Path(landing, table.feed, "delivered_on=2025-01-01"))
    assert_same_rows(read_feed(spark, landing, table).select(*table.fields), expected)


def test_export_overwrites_previous_only_on_success(spark, landing):
    target = f"{landing}/{FAULTS.feed}/delivered_on=2025-01-01"

    def export_fault(fault_id: str, transform=lambda rows: rows) -> None:
        df = make_raw_df(spark, FAULTS, [{"fault_id": fault_id}])
        export_table(transform(df), FAULTS, target, "csv")

    export_fault("first")
    export_fault("second")
    with pytest.raises(Exception, match="broken on purpose"):
        export_fault("third", failing)
    for actual_df in (
        read_export(spark, FAULTS, target, "csv"),
        read_feed(spark, landing, FAULTS),
        spark.read.csv(target, header=True),
    ):
        assert values(actual_df, "fault_id") == ["second"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_table(make_raw_df(spark, FAULTS, []), FAULTS, str(tmp_path), "csv")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_publish_does_not_rewrite_other_catalog_entries(spark, warehouse, tmp_path):
    large_table = Parts("id bigint", {str(i): f"folder/{i}" for i in range(1_000)})
    warehouse.publish({"large": large_table})
    for i in range(12):
        warehouse.publish({"small": Parts("id bigint", progress={"number": i})})
        reopened = Warehouse(spark, warehouse.root)
        assert reopened.parts("small").progress == {"number": i}
    assert reopened.parts("large") == large_table
    _, *later_commits = sorted(
        (tmp_path / "warehouse" / "_catalog").glob("[0-9]*.json")
    )
    assert all(file.stat().st_size < 200 for file in later_commits)


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.replace("numbers", failing(spark.range(9)))
    assert values(Warehouse(spark, warehouse.root).read("numbers"), "id") == [0, 1, 2]


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    (old_folder,) = warehouse.parts("numbers").folders.values()
    snapshot = warehouse.tables()
    warehouse.replace(
        "numbers", warehouse.read("numbers").selectExpr("id + 10 AS id"), by="id"
    )
    assert values(snapshot["numbers"], "id") == [0, 1]
    assert values(warehouse.read("numbers"), "id") == [10, 11]
    assert warehouse.stale_folders() == [old_folder]


def test_only_overwritten_partition_becomes_stale(spark, warehouse):
    warehouse.replace("numbers", spark.range(3), by="id")
    old_folder = warehouse.parts("numbers").folders["0"]
    warehouse.publish_parts(
        {"numbers": warehouse.stage("numbers", spark.range(1), by="id")}
    )
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]
    assert warehouse.stale_folders() == [old_folder]


def test_concurrent_writers_do_not_lose_catalog_updates(spark, warehouse):
    def publish_table(name: str) -> None:
        Warehouse(spark, warehouse.root).publish({name: Parts("id bigint")})

    names = [f"table_{i:02d}" for i in range(20)]
    publish_table(names[0])
    assert warehouse.names() == names[:1]
    run_in_parallel(spark, publish_table, names)
    assert warehouse.names() == names


def test_supports_special_characters_in_paths_and_partition_values(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b [c] 100%"))
    df = make_raw_df(
        spark, FAULTS, [{"component": name} for name in ("a/b", "x=%41", None)]
    )
    stored_df = warehouse.replace("faults", df, by="component")
    assert sorted(warehouse.parts("faults").folders) == ["a/b", "none", "x=%41"]
    assert values(stored_df, "component") == ["a/b", "x=%41", None]


def test_new_warehouse_exposes_only_declared_tables(warehouse):
    assert warehouse.read(FAULTS.name).count() == 0
    with pytest.raises(KeyError, match="no table mart_mttr"):
        warehouse.read("mart_mttr")


def test_scratch_files_use_shared_folder_and_are_cleaned_up(spark):
    with scratch_space(spark) as materialize:
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING))
        assert scratch_file.exists()
    assert not scratch_file.exists()


@pytest.fixture(params=["UTC", "America/New_York", "Europe/Berlin"])
def database(request, spark, tmp_path):
    """Yield an embedded database under each of three JVM default time zones."""
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_timezone = jvm_timezone.getDefault()
    jvm_timezone.setDefault(jvm_timezone.getTimeZone(request.param))
    yield embedded_database(spark, str(tmp_path / "database"))
    jvm_timezone.setDefault(original_timezone)


def test_jdbc_round_trip_preserves_values_and_types(spark, database):
    dst_overlap_times = (
        "2023-11-05T05:30:00.000001",
        "2023-11-05T06:30:00.000001",
        None,
    )
    rows = [
        {
            "component": text,
            "repair_start": time,
            "parts_cost_usd": cost,
            "warranty_claim": True,
        }
        for text, cost in zip(
            [*EDGE_CASE_STRINGS, "", None], [0, 0, 0, 0, 1.01, -5, 99999999.99, None, 3]
        )
        for time in dst_overlap_times
    ]
    repairs_df = make_raw_df(spark, REPAIRS, rows)
    database.write_table("repairs", repairs_df)

    partitions = database.range_slices(spark, "repairs", "parts_cost_usd")
    timestamp_cols = ["repair_start", "repair_end", "loaded_at"]
    actual_df = database.read_table(spark, "repairs", partitions, timestamp_cols)
    assert actual_df.rdd.getNumPartitions() > 2
    assert actual_df.dtypes == repairs_df.dtypes
    assert_same_rows(actual_df, records(repairs_df))


def test_database_stores_timestamps_in_utc(spark, database):
    dst_gap_times = ["2024-03-10T02:30:00.25", "2024-03-31T02:30:59.999999"]
    edge_cases = ["0001-01-02", "9999-12-30", None]
    times = ["2024-01-01T12:00", "2024-10-27T00:30", *dst_gap_times, *edge_cases]
    df = make_raw_df(spark, FAULTS, [{"occurred_at": time} for time in times]).select(
        "occurred_at"
    )
    database.write_table("faults", df)
    assert database.read_table(spark, "faults").dtypes == [("occurred_at", "timestamp")]
    noon_query = """SELECT * FROM faults WHERE "occurred_at" = '2024-01-01 12:00:00'"""
    assert database.read_query(spark, noon_query).count() == 1
    assert_same_rows(
        database.read_table(spark, "faults", instants=["occurred_at"]), records(df)
    )


def test_failed_jdbc_write_preserves_existing_rows(spark, tmp_path):
    def simulate_duplicate_task_write(name: str) -> None:
        spark.range(1).write.jdbc(database.url, f"{name}_incoming", mode="append")

    database = embedded_database(spark, str(tmp_path / "database"))
    database.write_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="broken on purpose"):
        database.write_table("numbers", failing(spark.range(0, 9, 1, 1)))
    with pytest.raises(RuntimeError, match="9 rows, but 10 arrived"):
        database.write_table("numbers", spark.range(9), simulate_duplicate_task_write)
    assert values(database.read_table(spark, "numbers"), "id") == [0, 1, 2]

    database.write_table("numbers", spark.range(2))
    assert values(database.read_table(spark, "numbers"), "id") == [0, 1]


def test_database_repr_hides_credentials():
    assert "hush" not in repr(Database("jdbc:any:password=hush", {"password": "hush"}))
