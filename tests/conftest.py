"""Shared fixtures: one local Spark session, the test tables and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from motorshed.sources.tables import INPUT_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("motorshed-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motorshed-tests-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    """A factory of DuckDB connections with the input tables of a folder registered as views."""
    cons = {}

    def connect(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            for t in INPUT_TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return connect


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns=None):
    """Rows equal as multisets, floats to 1e-9 relative; ``actual`` and ``expected`` are lists of tuples."""
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        if not all(_close(x, y) for x, y in zip(a, e)):
            raise AssertionError(f"row {i} differs ({columns}):\n  got      {a}\n  expected {e}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
