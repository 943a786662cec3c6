"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("installations", "emissions", "allowances", "country_codes", "rejected_rows")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def assert_same(spark_df, con, sql: str) -> int:
    """Assert equal columns and equal row multisets (doubles to 9 significant digits); returns row count."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert spark_df.columns == cols
    expected = rows_of(rel.fetchall())
    got = rows_of(spark_df.collect())
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]
    return len(got)
