import os
from pathlib import Path

import pytest

from rosterlens.session import settings
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.sessions import CLUSTER_LIKE_CONF, start_session
from tests.support.tables import OFFICES, create_df

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def offices(spark):
    return create_df(spark, OFFICES, "offices")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)
