"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cardlake.operators import ordering
from cardlake.session import get_session
from cardlake.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "cardlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _far_from_utc(spark):
    """Use a non-UTC session time zone to catch results that depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_values = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings, monkeypatch):
    """Simulate large inputs by disabling AQE partition coalescing and splitting even small groups into slices."""
    monkeypatch.setattr(ordering, "MAX_UNSLICED_ROWS", 3)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_tables(data_dir, seed=1)
    return data_dir
