import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from salesmart.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to catch unintended timestamp shifts.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins to simulate large dimension tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_partitions(settings) -> None:
    """Prevent AQE from coalescing small test datasets into a single partition."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return made_up.write_edge_case_dataset(tmp_path_factory.mktemp("awkward_shop"))


@pytest.fixture(scope="session")
def model_shop(tmp_path_factory) -> str:
    return made_up.write_learnable_dataset(tmp_path_factory.mktemp("model_shop"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory) -> str:
    return made_up.write_test_warehouse(
        tmp_path_factory.mktemp("tiny_shop"), made_up.TINY_SALES
    )
