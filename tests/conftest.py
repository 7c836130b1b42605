"""Shared fixtures: one local Spark session, the test-data folders and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("flight_movements", "flight_ends", "airports", "rental_listings", "us_states")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="waypoint-tests-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("waypoint-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    """Comparable form of a cell: floats to 9 significant digits, timestamps to naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=_key)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized_rows(actual), normalized_rows(expected)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n only in result: {only_a}\n only expected: {only_e}"
        )
