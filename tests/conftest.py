import os

import pytest

from tillpoint.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: model training and forecasting")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="tillpoint-tests",
                      extra={"spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")
