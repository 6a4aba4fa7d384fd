"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_extracts
from tests.builders import write_extracts
from tests.support import changed_settings
from tiffin.operators import joins
from tiffin.session import build_session
from tiffin.sources.lake import Lake


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tiffin tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing so small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    """Use a session time zone with a half-hour UTC offset and a DST transition within the test data's date range."""
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))
