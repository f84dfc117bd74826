import os
import tempfile

import pytest

from chatlytics.session import get_session


def data_dir(sf: str) -> str:
    """Folder of the test tables at one scale, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chatlytics-tests-")
    s = get_session(master="local[4]", shuffle_partitions=8,
                    extra={"spark.checkpoint.dir": scratch,
                           "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
