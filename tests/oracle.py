"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_connection(books_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(books_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.0001"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(df, con, sql, show: int = 5) -> str:
    """Empty string when equal as multisets of rows, otherwise a short report."""
    cols, left = spark_rows(df)
    right = duck_rows(con, sql, cols)
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:show]
    only_duck = list((b - a).elements())[:show]
    return (f"spark={len(left)} duck={len(right)} columns={cols}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
