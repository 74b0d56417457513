import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from promptframe.session import ensure_checkpoint_dir, local_session, ship_package

    s = local_session(4, "promptframe-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
