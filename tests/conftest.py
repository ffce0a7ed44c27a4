"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from stationcast.session import build_session
from tests.by_hand import ExampleTables
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # AQE would coalesce small inputs into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must be UTC in any session time zone; a half-hour offset is the hardest case.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def tables_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables():
    return tables_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return tables_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def example(spark, tmp_path):
    return ExampleTables(spark, tmp_path)
