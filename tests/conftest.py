"""Shared fixtures for the Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings

from tablewright.session import build_session
from tablewright.sources.scratch import SHARED_FOLDER_SETTING, create_literal_df
from tests import made_up_tables

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Disable the C2 JIT compiler, which costs more time than it saves on tables this small.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **SPARK_SETTINGS,
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def column(table):
    """Return a factory that builds a DataFrame with a key column ``id`` and a double column ``x``."""
    return lambda values: table("id bigint, x double", enumerate(values))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    return made_up_tables.write(
        made_up_tables.make_edge_case_tables(sample_dir),
        tmp_path_factory.mktemp("odd"),
        files=3,
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return made_up_tables.write(
        made_up_tables.make_empty_tables(sample_dir),
        tmp_path_factory.mktemp("empty"),
        files=1,
    )
