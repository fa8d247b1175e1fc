from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from chicane.operators import skew
from chicane.operators.skew import ROWS_PER_TASK_CONF
from chicane.session import build_session
from tests.builders import write_input_tables
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a data directory, leaving the rest empty."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def crowded(spark, monkeypatch):
    """Force skew handling: treat keys with over two rows as hot and disable lookup broadcasts."""
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", -1)
    spark.conf.set(ROWS_PER_TASK_CONF, 2)
    yield
    spark.conf.unset(ROWS_PER_TASK_CONF)


@pytest.fixture(params=["plain", "crowded"])
def either_way(request):
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and AQE shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def writes(monkeypatch):
    """Record every DataFrame that is written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs
