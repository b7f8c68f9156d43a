import os
import tempfile

import pytest

from hoopframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8, app_name="hoopframe-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoopframe-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
