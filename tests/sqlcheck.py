"""Run a SQL statement on DuckDB over the landed tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("extract_manifest", "store_extract", "dept_sales_extract", "fact_extract",
          "dashboard_request")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _order(v) -> str:
    kind, value = v
    if kind == "l":
        return repr([_order(x) for x in value])
    return repr(float(value)) if kind == "n" else repr(value)


def _close(a, b, rel):
    if a == b:
        return True
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if isinstance(a[1], decimal.Decimal) and isinstance(b[1], decimal.Decimal):
            return False  # integers and decimals are exact
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return False


def normalize(rows) -> list:
    out = []
    for r in rows:
        out.append(tuple(("z", None) if v is None else _norm(v) for v in r))
    return sorted(out, key=lambda r: tuple((p[0], _order(p)) for p in r))


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9, ignore=()):
    """Spark result equals the SQL result as a multiset of rows.

    Integers and decimals must be equal; floating-point numbers may differ by ``rel``.
    """
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g, e = normalize(got), normalize(exp)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
