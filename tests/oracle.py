"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tracefold.sources.tables import TABLES


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int):
        return float(v)
    return v


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, folder: str, sql: str, digits: int = 6):
    """Return a list of differences between the Spark rows and the SQL rows (empty when equal)."""
    cols, expected = duck(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if list(got_cols) != list(cols):
        problems.append(f"columns differ: {got_cols} vs {cols}")
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    exp = normalized(expected, digits)
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    for a, b in zip(got, exp):
        if a != b:
            problems.append(f"first differing row: spark={a} sql={b}")
            break
    return problems
