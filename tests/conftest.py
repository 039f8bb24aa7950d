import os
import tempfile

import pytest

from listwise.session import session


@pytest.fixture(scope="session")
def spark():
    spark = session("local[8]", "listwise-tests", shuffle_partitions=8,
                    extra={"spark.driver.memory": "8g"})
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listwise-ckpt-", dir="/tmp"))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="listwise-test-", dir="/tmp")
