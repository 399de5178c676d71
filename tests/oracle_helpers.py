"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


# DuckDB result types and the Spark types that stand for them.
SPARK_TYPE_OF = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>", "INTEGER[]": "array<int>",
}


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    types = [SPARK_TYPE_OF.get(str(t), str(t)) for t in rel.types]
    return list(zip(rel.columns, types)), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-6):
    cols, expected = duckdb_result(tables_dir, sql)
    got_rows = spark_df.collect()
    got_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    assert got_cols == cols, (got_cols, cols)
    got = sorted([tuple(_norm(v) for v in r) for r in got_rows], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e, rel), (g, e)
