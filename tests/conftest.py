"""Shared fixtures: one local Spark session, the test-table folders, and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "category_translation",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="orderlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime, date)):
        return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _rounded_key(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else (v if v is not None else "<null>") for v in row)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Order-insensitive comparison; doubles compared with a small relative tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if Counter(left) == Counter(right):
        return
    ls = sorted(left, key=lambda r: repr(_rounded_key(r)))
    rs = sorted(right, key=lambda r: repr(_rounded_key(r)))
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for i, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"column {columns[i] if columns else i}: {x!r} != {y!r}\n spark={a}\n duck={b}"
