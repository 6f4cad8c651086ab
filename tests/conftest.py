"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from chartwise.schemas import TABLES
from chartwise.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SQL_ROOT = Path(__file__).resolve().parent.parent / "chartwise"


def data_dir(scale: str = "sf0.01") -> str:
    return f"{DATA_ROOT}/{scale}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="chartwise-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    return con


def sql_text(name: str) -> str:
    hits = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert len(hits) == 1, f"expected one SQL file for {name}, found {hits}"
    return hits[0].read_text()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9):
    """Equal as multisets, floats compared to a relative tolerance."""
    def key(row):
        return tuple((0, "") if v is None else (1, str(_norm(v, 3))) for v in row)

    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=10 ** -digits), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def check_against_sql(spark_df, name: str, scale: str = "sf0.01", **kw):
    con = duck(scale)
    expected = con.execute(sql_text(name)).fetchall()
    assert_same_rows(rows_of(spark_df), expected, **kw)
