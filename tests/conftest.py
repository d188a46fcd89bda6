"""Fixtures for the shared Spark session and the input datasets used in end-to-end job tests."""

import os
from pathlib import Path

import pytest

from jobtally.session import build_session
from tests.messy_tables import write_messy_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder inside TEST_DATA_DIR to run jobs on",
    )
    parser.addoption(
        "--messy-seed",
        type=int,
        default=1,
        help="the seed of the generated messy tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """The folder of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(
        Path(
            os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def messy(request, spark, tmp_path_factory) -> str:
    """Generate small random tables with the edge cases allowed in the inputs, and return their folder."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder, request.config.getoption("--messy-seed", 1))
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "messy"])
def tables(request) -> str:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)
