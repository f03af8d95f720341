"""Shared fixtures: one local Spark session, the data folders, a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from cardpulse import session as cp_session

TABLES = ["txn_log", "wire_msgs", "csv_lines", "card_feed", "holder_feed", "merchant_feed"]


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cardpulse-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("cardpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    cp_session.configure(s)
    yield s


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of a data folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if v is None:
        return ("null", "")
    return (type(v).__name__, v)


def norm_rows(rows) -> list:
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, norm_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, norm_rows(rel.fetchall())


def assert_same(df, con, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
