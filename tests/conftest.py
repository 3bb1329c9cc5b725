import os

import pytest

from fieldrev.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="fieldrev-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(test_data_root):
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data_root):
    path = os.path.join(test_data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path
