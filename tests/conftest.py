from __future__ import annotations

import os
from pathlib import Path

import pytest

from skytally.queries.marts import stored_marts
from skytally.session import session_builder
from skytally.sources.scratch import SHARED_FOLDER_SETTING
from tests import odd_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = (
        session_builder("skytally-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def with_settings(spark):
    """Return a factory that creates sessions with config overrides, leaving ``spark`` unchanged."""

    def create_session(overrides: dict[str, str]):
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_dataset.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_marts_dir(spark, odd_dir) -> str:
    return stored_marts(spark, odd_dir)
