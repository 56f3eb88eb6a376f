import os

import pytest

from contrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="contrail-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
