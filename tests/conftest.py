import os

import pytest

from leadflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    return build_session("leadflow-tests", master="local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
