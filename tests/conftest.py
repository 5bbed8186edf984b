import os
import tempfile

import pytest

from tillstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="tillstar-tests", master="local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-")
