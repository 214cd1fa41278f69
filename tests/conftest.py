"""Shared fixtures: one Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tidemart.schemas import RAW_SCHEMAS
from tidemart.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemart-tests-")
    session = build_session(
        app_name="tidemart-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
        },
    )
    # Tests own their checkpoint folder only when the environment sets none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sort_key(row):
    exact = tuple("" if v is None else str(v) for v in row if not isinstance(v, float))
    approx = tuple(
        -1e300 if v is None else round(v, 3) for v in row if isinstance(v, float) or v is None
    )
    return exact, approx


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Compare a Spark result with rows from DuckDB as multisets, floats within 1e-9."""
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    got = sorted((tuple(r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"
