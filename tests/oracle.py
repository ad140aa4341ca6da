"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "DECIMAL(18,2)": "decimal(18,2)", "DECIMAL(5,2)": "decimal(5,2)",
}


def _connect(base: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(base).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def duck_types(base: str, sql: str) -> list[tuple[str, str]]:
    described = _connect(base).execute(f"DESCRIBE {sql}").fetchall()
    return [(r[0], SPARK_TYPE.get(str(r[1]), str(r[1]))) for r in described]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(r):
    return tuple((x is None, type(x).__name__, round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in r)


def _same(g, w) -> bool:
    if isinstance(g, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
        return math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(w, float) and isinstance(g, int) and not isinstance(g, bool):
        return math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)
    return g == w


def normalize(data) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in data), key=_key)


def assert_same(df, base: str, sql: str, ordered_by: str | None = None) -> None:
    names, want = duck(base, sql)
    assert list(df.columns) == names, (df.columns, names)
    assert list(df.dtypes) == duck_types(base, sql), (df.dtypes, duck_types(base, sql))
    got = normalize(tuple(r) for r in df.collect())
    want = normalize(want)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (g, w)
