import os

import pytest

from fundflow.config import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="fundflow-tests", cores="4", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
