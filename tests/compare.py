"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("players", "stats", "skilling", "bossing", "clues", "roster_docs", "snapshot_docs", "rates")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def save_table(df, folder: str, name: str) -> None:
    """Write a table as the single file that ``duck_rows`` reads."""
    df.coalesce(1).write.parquet(f"{folder}/written/{name}")
    part = next(f for f in os.listdir(f"{folder}/written/{name}") if f.endswith(".parquet"))
    os.symlink(f"{folder}/written/{name}/{part}", f"{folder}/{name}.parquet")


def norm(v):
    """Plain comparable values: instants as UTC epoch micros, rows as dicts."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return {k: norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    return v


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
        return a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def sort_key(row: dict) -> tuple:
    parts = []
    for k in sorted(row):
        v = row[k]
        if isinstance(v, (float, list, dict)):
            continue
        parts.append((v is None, repr(v)))
    return tuple(parts)


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    cols, rows = duck_rows(data_dir, sql)
    expected = [{c: norm(v) for c, v in zip(cols, r)} for r in rows]
    got = [{c: norm(r[c]) for c in spark_df.columns} for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        assert close(g, e), (g, e)
