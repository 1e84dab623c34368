"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import build_session

TABLES = ("bank_records", "bank_lines", "topic_messages", "balance_history",
          "feature_vectors", "image_tensors")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="ledgerlens-tests-")
    return build_session("local[4]", "ledgerlens-tests", shuffle_partitions=4,
                         checkpoint_dir=os.path.join(scratch, "checkpoints"))


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return round(float(v), places)
    return v


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
