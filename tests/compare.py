"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("hris_employees", "ats_requisitions", "ats_candidates", "survey_engagement", "name_aliases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal as multisets of rows (floats to 9 places), else a description."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    a = sorted(sr, key=_key)
    b = sorted(dr, key=_key)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:max_show]
    only_d = [r for r in b if r not in sa][:max_show]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_s}; only duckdb: {only_d}"
