import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.support import records
from upkeep.queries.registry import QUERIES
from upkeep.session import start_session
from upkeep.sources.warehouse import Warehouse

# Keep Hypothesis runs deterministic, regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone to expose time zone dependencies."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture(scope="session")
def datasets(data_dir, tmp_path_factory) -> dict[str, Path]:
    """Return the paths of the sample, edge-case and empty datasets."""
    return {
        "sample": data_dir / "sf0.01",
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, datasets):
    """Yield a result lookup for tests parametrized by query ``name`` and dataset ``kind``.

    Query planning dominates on data this small, so a module's queries are submitted to a thread
    pool up front.
    """

    def run_query(name: str, kind: str) -> list[dict]:
        return records(QUERIES[name](spark.newSession(), str(datasets[kind])))

    cases = [
        (test.callspec.params["name"], test.callspec.params["kind"])
        for test in request.session.items
        if test.module is request.module and "result_of" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    yield lambda name, kind: futures[name, kind].result()
    pool.shutdown(cancel_futures=True)
