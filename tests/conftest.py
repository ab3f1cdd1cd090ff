"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

RAW_TABLES = ("customers_raw", "accounts_raw", "transactions_raw", "warehouse_transactions")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session(
        "local[4]",
        app_name="tidemark-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tidemark-case-")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if hasattr(v, "item"):
        return v.item()
    return v


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset comparison)."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(df, con, sql: str) -> None:
    got = as_bag(df.collect())
    result = con.execute(sql)
    expected = as_bag(result.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in result.description]
    assert got == expected
