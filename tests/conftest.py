"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner for reference SQL."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from ledgerline.session import local_session

TABLES = ("charges_view", "subscriptions", "plans", "customers_view", "invoices_view", "credit_events",
          "credit_histories", "videos", "facelesses", "real_clones", "captions", "coupons", "refunds", "users",
          "social_accounts", "ideas")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = local_session(cores=4, shuffle_partitions=4, app_name="ledgerline-tests", extra_conf={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "ledgerline.asOf": "2024-07-15",
    })
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(source_dir: str, sql: str):
    """Run SQL in DuckDB over the raw tables of a folder, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, ordered=False):
    assert list(actual_cols) == list(expected_cols)
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    act = [tuple(_norm(x) for x in r) for r in actual_rows]
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        exp, act = sorted(exp, key=key), sorted(act, key=key)
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    for a, e in zip(act, exp):
        assert a == e, f"{a} != {e}"


def assert_matches_sql(df, source_dir, sql, ordered=False):
    cols, expected = duck(source_dir, sql)
    assert_same_rows(df.columns, rows_of(df), cols, expected, ordered=ordered)
