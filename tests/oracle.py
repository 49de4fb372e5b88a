"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def connect(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{base}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.9g}")
        out.append((x is None, "" if x is None else repr(x) if isinstance(x, float) else str(x)))
    return tuple(out)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Assert equal multisets (or sequences), floats compared with a relative tolerance.

    Rows are sorted on a key with floats rounded to nine significant digits, so sums
    taken in a different order still line up, then compared pairwise.
    """
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def check(spark_df, base: str, sql: str, ordered: bool = False) -> None:
    expected = [tuple(_norm(x) for x in r) for r in connect(base).execute(sql).fetchall()]
    same_rows(rows_of(spark_df), expected, ordered)
