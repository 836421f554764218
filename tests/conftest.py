import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_tables
from tests.session import local_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def test_data():
    if data_root := os.environ.get("TEST_DATA_DIR"):
        return Path(data_root)
    pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
        pytrace=False,
    )


@pytest.fixture(scope="session")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
