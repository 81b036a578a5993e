import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from tests.support.session import NO_BROADCAST
from tillstar.runtime.scratch import SHARED_FOLDER_SETTING
from tillstar.runtime.session import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables(seed=7)
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-table query plans (shuffle joins, no partition coalescing) and use a time zone far from UTC."""
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark,
        {
            **NO_BROADCAST,
            **no_coalescing,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables with default settings, then the edge-case tables with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
