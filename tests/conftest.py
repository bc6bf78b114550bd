"""Shared fixtures for the Spark session and source table directories."""

import os
from pathlib import Path

import pytest

from tallyworks.session import build_session, session_settings
from tests import variants


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable auto-broadcast joins and partition coalescing so that small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def rough(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    variants.write_dirty_tables(Path(sample), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    variants.write_empty_tables(Path(tiny), folder)
    return str(folder)
