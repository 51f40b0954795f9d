"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from sparkwright.session import build_session, fresh_name

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ["districts", "guest_lines", "device_log", "device_registry", "app_log", "access_log",
          "behaviour_msgs", "movies", "viewers", "ratings", "members", "purchases",
          "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "embeddings", "nation", "region", "audit_log", "kv_lines"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def embedded_database() -> str:
    """URL of a new in-memory database, visible to the session's own JVM."""
    return f"jdbc:derby:memory:{fresh_name('db')};create=true"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every test table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, dict)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False):
    """Spark result equals DuckDB result as a multiset (or as a list when ordered)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got), rows_of(duck_pdf)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def assert_same_rows_in_duckdb(spark_df, con, sql: str, scratch: str):
    """Multiset equality for large results, checked inside DuckDB.

    The Spark result is written as Parquet and compared with ``EXCEPT ALL`` in
    both directions, so no rows pass through Python.
    """
    spark_df.write.mode("overwrite").parquet(scratch)
    con.execute(f"CREATE OR REPLACE VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW want AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    assert (missing, extra) == (0, 0), f"{missing} rows missing, {extra} unexpected"
