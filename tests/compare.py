"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _exact_part(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row):
    return tuple(v for v in row if isinstance(v, float))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same_rows(got, expected) -> tuple[bool, list, list]:
    """Multiset equality, with floats compared to a relative tolerance."""
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if Counter(map(_exact_part, got)) != Counter(map(_exact_part, expected)):
        a, b = Counter(map(_exact_part, got)), Counter(map(_exact_part, expected))
        return False, list((b - a).items())[:5], list((a - b).items())[:5]
    buckets: dict = {}
    for r in expected:
        buckets.setdefault(_exact_part(r), []).append(_floats(r))
    for r in got:
        options = buckets[_exact_part(r)]
        fl = _floats(r)
        for i, o in enumerate(options):
            if all(_close(x, y) for x, y in zip(fl, o)):
                options.pop(i)
                break
        else:
            return False, [options[:3]], [r]
    return True, [], []


def assert_same(spark_df, sql: str, root: str) -> None:
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    ok, missing, extra = same_rows(got, expected)
    if not ok:
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
