import os
import tempfile

import pytest

from tessera.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", app="tessera-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("tessera.work.dir", work)
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_ROOT}/odd"
