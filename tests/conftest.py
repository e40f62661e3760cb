"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.conf import RuntimeConfig

from tests.awkward import add_edge_case_rows
from tests.support import connect_duckdb, start_session

# Every example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def cluster_warehouse(spark, monkeypatch, tmp_path) -> Path:
    """Mock a cluster session whose shared warehouse directory has Spark's default name."""
    warehouse_dir = tmp_path / "spark-warehouse"
    original_get = RuntimeConfig.get

    def mock_get(config, name, *default):
        is_warehouse = name == "spark.sql.warehouse.dir"
        return (
            f"file:{warehouse_dir}"
            if is_warehouse
            else original_get(config, name, *default)
        )

    # This master URL is a placeholder; nothing connects to it.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    monkeypatch.setattr(RuntimeConfig, "get", mock_get)
    return warehouse_dir


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the file format of each scan when a DataFrame is written, counted or collected."""
    formats, df_class = [], type(spark.range(0))

    def record_scans(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            formats.extend(re.findall(r"Relation .*\] (\w+)", plan))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(record_scans(df_class.write.fget)))
    for name in ("count", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, record_scans(getattr(df_class, name)))
    return formats


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def source(data_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus synthetic edge-case patients."""
    source_dir = tmp_path_factory.mktemp("source")
    add_edge_case_rows(data_dir / "sf0.01", source_dir)
    return str(source_dir)


@pytest.fixture(scope="session")
def sql(source):
    return connect_duckdb(source)
