import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.runtime import CHECKPOINT_SETTING
from cartilha.session import local_session
from cartilha.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every report on empty and odd tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session that makes small tests behave like large runs.

    Adaptive partition coalescing is disabled so that groups span multiple tasks. The time zone
    has a half-hour offset to expose accidental dependencies on UTC.
    """
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
