"""Shared fixtures: one local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from linkrank.session import build_session

TABLES = ("page_records", "adjacency_lines", "rank_states", "count_lines", "part", "lineitem")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_at(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", 4, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path / "out")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``tables`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[:1] == ("f",) and b[:1] == ("f",):
            x, y = a[1], b[1]
            if x is None or y is None:
                return x is y
            if math.isnan(x) or math.isnan(y):
                return math.isnan(x) and math.isnan(y)
            return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-300)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel: float = 0.0):
    """Order-insensitive equality; floats equal within ``rel`` relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"{a} != {b}"


def same_as_sql(df, sql: str, tables: str, rel: float = 0.0):
    """Run ``df`` on Spark and ``sql`` on DuckDB over ``tables`` and compare."""
    rows = [tuple(r) for r in df.collect()]
    cursor = duck(tables).execute(sql)
    expected = cursor.fetchall()
    assert len(df.columns) == len(cursor.description)
    assert_same_rows(rows, expected, rel)
    return rows
