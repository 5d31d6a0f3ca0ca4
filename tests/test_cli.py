"""Tests that CLI commands run the corresponding jobs."""

import shutil

import pytest

from tests.support import write_delivery
from upkeep.cli import main
from upkeep.schemas import FAULTS, REPAIRS, TELEMETRY


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args: str, status: int = 0) -> str:
        assert main([*args, "--warehouse", warehouse.root], spark) == status
        captured = capsys.readouterr()
        return captured.out.replace(" ", "") + captured.err

    return run_command


def test_load_and_query(run, landing):
    record = {"fault_id": "F1", "severity": "low", "occurred_at": "2025-01-01T00:00:00"}
    write_delivery(landing, FAULTS, "2025-02-01", [{**record, "vehicle_id": "V1"}])
    assert "|raw_fault_codes|2025-02-01|1|1|" in run("load", "--landing", landing)
    assert "|raw_fault_codes|1|" in run("tables")
    assert "|F1|2025-01-01|" in run(
        "sql", "SELECT fault_id, fault_month FROM int_vehicle_faults"
    )


def test_adopt_imports_tables_and_follow_streams_alerts(run, data_dir, tmp_path):
    dataset = data_dir / "sf0.001"
    source = tmp_path / "source"
    assert "|load_watermarks|4|" in run("adopt", "--dataset", str(dataset))
    with pytest.raises(ValueError, match="already has raw_vehicles"):
        run("adopt", "--dataset", str(dataset))

    for table in (FAULTS, REPAIRS, TELEMETRY):
        (source / table.name).mkdir(parents=True)
        shutil.copy(dataset / f"{table.name}.parquet", source / table.name)
    assert "|live_anomaly_alerts|" in run("follow", "--source", str(source))
    intersect_query = "TABLE live_anomaly_alerts INTERSECT TABLE mart_anomaly_alerts"
    assert run("sql", f"SELECT count(*) FROM ({intersect_query})") == run(
        "sql", "SELECT count(*) FROM mart_anomaly_alerts"
    )


def test_failed_rule_exits_nonzero_in_strict_mode(run, tmp_path):
    rules_path = tmp_path / "volume.json"
    rules_path.write_text(
        '[{"table": "raw_vehicles", "column": "*", "kind": "row_count", "low": 1}]'
    )
    assert "|all|1|0|1|false|" in run("check", "--rules", str(rules_path))
    assert "raw_vehicles.* row_count" in run(
        "check", "--rules", str(rules_path), "--strict", status=1
    )


def test_every_query_has_description(capsys):
    assert main(["queries"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())


def test_saves_named_query_result(spark, datasets, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "--save",
            output_path,
            "query",
            "top_vehicles",
            "--dataset",
            str(datasets["sample"]),
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 10
