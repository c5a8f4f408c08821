"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("signal_lines", "signal_posts", "count_updates", "api_calls", "source_settings", "batch_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v == int(v):
        return int(v)
    return v


def rows(frame: pd.DataFrame) -> Counter:
    frame = frame.copy()
    for c in frame.columns:
        if str(frame[c].dtype).startswith("datetime"):
            frame[c] = frame[c].astype("datetime64[us]")
    return Counter(tuple(repr(_cell(x)) for x in r) for r in frame.itertuples(index=False))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert a == b, f"only in Spark: {list((a - b).items())[:5]} only in SQL: {list((b - a).items())[:5]}"
