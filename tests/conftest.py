import os
import tempfile

import pytest

from tallyhub.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tallyhub-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhub-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyhub-run-")
