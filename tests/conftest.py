import os
from pathlib import Path

import pytest

from flightcase.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import local_session, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root folder of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes the given tables to a new data folder; all others are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def without_broadcast(spark):
    """Disable size-based broadcasting to exercise the plans for large inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
