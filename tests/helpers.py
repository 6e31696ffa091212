"""Comparison of Spark results with reference results computed by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from tailorbook.sources.tables import STORE_TABLES


def duckdb_conn(folder: str):
    con = duckdb.connect()
    for t in STORE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}")
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, ref_rows, key_len=None):
    assert len(spark_rows) == len(ref_rows), (len(spark_rows), len(ref_rows))
    k = key_len
    if k:
        a = sorted(spark_rows, key=lambda r: _key(r[:k]))
        b = sorted(ref_rows, key=lambda r: _key(r[:k]))
    else:
        a = sorted(spark_rows, key=_key)
        b = sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)
