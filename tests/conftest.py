import os
import tempfile

import pytest

from quillstock.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="quillstock-tests-")
    yield build_session("local[4]", shuffle_partitions=8, app="quillstock-tests", checkpoint_dir=folder)


@pytest.fixture(scope="session")
def data_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.001")


@pytest.fixture(scope="session")
def data_root_mid():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "odd")
