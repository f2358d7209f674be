"""Row-level comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["feed", "daily_bars", "stored_features", "bar_corrections", "predictions", "watchlists"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per table over its Parquet file.

    The statements test NaN by its text form: over Parquet files DuckDB
    folds ``isnan`` to false from file statistics that ignore NaN.
    """
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, -1e308) if math.isnan(v) else (1, round(v, 4)))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((3, v if not isinstance(v, bool) else int(v)))
    return out


def same(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, con, sql: str, key: list[str] | None = None, rtol: float = 1e-6,
               atol: float = 1e-8, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty if equal)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    if names != spark_df.columns:
        return [f"columns differ: spark {spark_df.columns} vs sql {names}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(got) != len(expected):
        return [f"row count: spark {len(got)} vs sql {len(expected)}"]
    idx = [names.index(k) for k in key] if key else list(range(len(names)))

    def order(row):
        return _sort_key([row[i] for i in idx]) + _sort_key(row)

    got.sort(key=order)
    expected.sort(key=order)
    problems = []
    for g, e in zip(got, expected):
        for n, a, b in zip(names, g, e):
            if not same(a, b, rtol, atol):
                problems.append(f"{n}: spark {a!r} vs sql {b!r} in {g[:3]}")
                break
        if len(problems) >= limit:
            break
    return problems
