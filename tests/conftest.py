import os
import tempfile

import pytest

from roomsafe.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roomsafe-tests-")
    session = local_session(
        "*",
        app="roomsafe-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"), "spark.sql.warehouse.dir": os.path.join(scratch, "wh")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path
