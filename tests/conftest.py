"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing the sample deliveries."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.lakehouse import Lakehouse
from tests.builders import write_deliveries
from tests.messy import write_messy_deliveries


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_deliveries(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_deliveries(tmp_path_factory.mktemp("empty"))
