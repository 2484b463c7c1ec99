"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("invoice_lines", "store_directory", "name_exclusions", "holiday_calendar", "products")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    return v


def rows_of(pdf, columns, digits=6):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6):
    """Assert equal columns and equal multisets of rows (floats to ``digits``)."""
    expected = duck(data_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, list(got.columns), digits), rows_of(expected, list(expected.columns), digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if a != b:
        diff = [x for x in a if x not in set(b)][:5]
        missing = [x for x in b if x not in set(a)][:5]
        raise AssertionError(f"rows differ; extra {diff}; missing {missing}")
