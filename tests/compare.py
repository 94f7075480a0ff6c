"""Comparison of Spark results with DuckDB over the landed Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from milpa import schemas

LANDED_TABLES = list(schemas.LANDED)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, bytearray):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm_value(x) for x in rec) for rec in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result (as a multiset unless ``ordered``)."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(duck(folder), sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
