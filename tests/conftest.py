import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from sitesunset.config import Config
from sitesunset.environment import Environment
from sitesunset.session import build_session
from tests.odd_export import write_export, write_edge_case_export
from tests.support import POLICY, RUN_TIME, InMemoryTables

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, to verify that no result depends on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark):
    """Return a factory for in-memory tables: `tables(site=[("a1", "Title", "project")])`."""
    return lambda **rows: InMemoryTables(spark, rows)


@pytest.fixture
def environment(spark, tmp_path):
    """Return a factory for environments over in-memory tables. `settings` overrides the config."""

    def build(settings=None, **rows):
        config_kwargs = {"policy": POLICY, "run_time": RUN_TIME, **(settings or {})}
        config = Config("test", str(tmp_path / "output"), **config_kwargs)
        return Environment(spark, config, InMemoryTables(spark, rows))

    return build


@pytest.fixture
def text_file(tmp_path):
    def write(text, name="list.txt"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write
