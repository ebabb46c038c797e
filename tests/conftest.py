import os
import tempfile

import pytest

from tidewatch.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewatch-tests-")
    session = build_session("tidewatch-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, root):
    return os.path.join(root, request.param)
