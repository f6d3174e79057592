import os

import pytest

from flowguard.session import build_session
from flowguard.sources import files
from tests import building


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("flowguard-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def new_run(monkeypatch):
    """Return a callable that simulates an application restart by resetting the record of written files."""
    return lambda: monkeypatch.setattr(files, "_made_in_this_run", set())


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a dataset of a few thousand realistic records."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return building.write_dataset(
        tmp_path_factory.mktemp("odd"), building.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write the models and taxonomy of ``odd_data`` with empty traffic tables and return the path."""
    tables = {
        name: [] if name.endswith(("_lines", "_records")) else rows
        for name, rows in building.make_edge_case_tables().items()
    }
    return building.write_dataset(tmp_path_factory.mktemp("empty"), tables)
