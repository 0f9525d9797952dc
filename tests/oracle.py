"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both sides are normalised before comparing: timestamps to epoch microseconds,
dates to epoch days, decimals and doubles to floats rounded to 6 places.  The
rows are compared as multisets.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

INPUT_TABLES = ("cities", "api_payloads", "current_weather", "forecasts", "raw_current_weather", "raw_forecasts")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        elif isinstance(f.dataType, (T.DecimalType, T.FloatType)):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"cast({q} - date '1970-01-01' as bigint)")
        elif t.startswith("DECIMAL") or t == "FLOAT":
            exprs.append(f"cast({q} as double)")
        else:
            exprs.append(q)
    rows = con.sql(f"select {', '.join(exprs)} from ({sql})").fetchall()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(r):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in r)


def _close(a: list[tuple], b: list[tuple]) -> bool:
    """Same rows when floats may differ in the last places (summation order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_coarse), sorted(b, key=_coarse)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True


def assert_same(df: DataFrame, con, sql: str, columns_only: bool = False) -> int:
    """Assert the Spark frame and the DuckDB statement return the same rows."""
    names, drows = _duck_rows(con, sql)
    assert [n.lower() for n in names] == [f.name.lower() for f in df.schema.fields], (names, df.columns)
    srows = _spark_rows(df)
    s = Counter(tuple(_norm(v) for v in r) for r in srows)
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    if s != d and not _close(srows, drows):
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} duckdb {len(drows)}\nspark only: {only_s}\nduckdb only: {only_d}"
        )
    return len(srows)


def rows_of(df: DataFrame) -> Counter:
    """The rows of a frame as a multiset, with times as epoch numbers."""
    return Counter(tuple(_norm(v) for v in r) for r in _spark_rows(df))
