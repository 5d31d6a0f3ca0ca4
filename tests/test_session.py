"""Test parallel job execution and shared temp directory resolution."""

import tempfile
from types import SimpleNamespace

import pytest

from upkeep.session import run_in_parallel
from upkeep.sources.database import embedded_database
from upkeep.sources.scratch import SHARED_FOLDER_SETTING, new_shared_temp_path


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_temp_path_uses_configured_directory():
    session = make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_shared_temp_path(session).startswith("hdfs:///shared/upkeep-")
    assert new_shared_temp_path(session) != new_shared_temp_path(session)


def test_only_local_mode_falls_back_to_system_temp_directory():
    assert new_shared_temp_path(make_stub_session("local[8]", {})).startswith(
        tempfile.gettempdir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            new_shared_temp_path(make_stub_session(master, {}))


def test_embedded_database_requires_local_mode(tmp_path):
    with pytest.raises(RuntimeError, match="needs local mode"):
        embedded_database(make_stub_session("yarn", {}), str(tmp_path))


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor: int) -> None:
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, run_job, range(20))
    assert len(results) == 19


def test_run_in_parallel_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert (
            run_in_parallel(spark, sc.getLocalProperty, ["owner"] * 3)
            == ["nightly"] * 3
        )
    finally:
        sc.setLocalProperty("owner", None)
