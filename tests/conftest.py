import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from slowscope.session import build_session

    session = build_session("local[4]", app_name="slowscope-tests", shuffle_partitions=8)
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slowscope-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    from tests.sqlcheck import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.sqlcheck import duck

    return duck(sf001)
