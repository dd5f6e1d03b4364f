"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ridelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str, tables=("trip_records", "zones", "licenses", "trip_messages", "legacy_trips")):
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if hasattr(value, "as_tuple"):
        return float(value)
    if isinstance(value, float):
        return float(f"{value:.{digits}g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalized(rows, digits: int = 12):
    """Rows as sorted tuples, decimals as floats and doubles to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in tuple(r)) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, digits: int = 12):
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"rows differ; missing {missing}, unexpected {extra}")


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
