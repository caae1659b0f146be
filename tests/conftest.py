"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tallyframe.session import build_session

TABLES = ("text_lines", "weather_lines", "users", "movies", "ratings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyframe-tests-")
    s = build_session("tallyframe-tests", master="local[4]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": scratch,
                             "spark.driver.memory": "4g",
                             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyframe-case-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, expected: list[tuple], columns: list[str] | None = None):
    """Order-insensitive equality of a Spark result with expected rows."""
    if columns is not None:
        assert spark_df.columns == columns
    got = sorted(rows_of(spark_df), key=repr)
    exp = sorted([tuple(_norm(x) for x in r) for r in expected], key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def assert_matches_sql(spark_df, data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert_same_rows(spark_df, expected)
