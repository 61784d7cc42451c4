"""Shared fixtures: one local Spark session, the test table folders and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cinder.session import build_session

RAW_TABLES = ["ratings", "title_lines", "people", "purchases", "weather", "graph_lines", "name_lines", "book_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cinder-tests-")
    session = build_session(master="local[4]", app_name="cinder-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
