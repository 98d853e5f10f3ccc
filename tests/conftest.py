"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from rillgauge.runtime import settings
from rillgauge.runtime.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def large_scale_plans(spark):
    """Lower the broadcast and group size thresholds so that operators use their large-scale plans on small inputs."""
    with session_settings(
        spark, {settings.MAX_BROADCAST_ROWS: 1, settings.MAX_GROUP_ROWS: 5}
    ):
        yield


@pytest.fixture(params=["simple", "large_scale"])
def either_plan(request):
    """Run a test with both the simple and the large-scale query plans."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale_plans")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)
