"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return float(v)
    return v


def close(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df: DataFrame, sql: str, base_dir: str, key: list[str],
                   tol: float = 1e-9) -> int:
    """Assert that ``df`` holds the same rows as ``sql`` (matched on ``key``)."""
    cols = df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    dcols, drows = duck_rows(sql, base_dir)
    missing = [c for c in cols if c not in dcols]
    assert not missing, f"reference lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    want = [tuple(norm(r[i]) for i in idx) for r in drows]
    kidx = [cols.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in kidx)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    only_got = sorted(set(g) - set(w), key=repr)[:5]
    only_want = sorted(set(w) - set(g), key=repr)[:5]
    assert not only_got and not only_want, f"keys only in Spark {only_got}, only in reference {only_want}"
    bad = [(k, g[k], w[k]) for k in g if not close(g[k], w[k], tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)
