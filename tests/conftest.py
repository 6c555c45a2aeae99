"""Shared fixtures: a single Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from skypass.operators.joins import MAX_BROADCAST_ROWS_KEY
from skypass.session import build_session, session_settings
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables

SMALL_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "2g",
    "spark.buffer.pageSize": "1m",
}

# Use a time zone far from UTC, and set broadcast thresholds so that joins take their large-table code paths.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_BROADCAST_ROWS_KEY: "0",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def unfriendly_session(spark):
    with session_settings(spark, ADVERSARIAL_SETTINGS):
        yield spark


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with adversarial settings."""
    if request.param == "odd":
        request.getfixturevalue("unfriendly_session")
    return request.getfixturevalue(f"{request.param}_dir")
