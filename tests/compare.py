"""Row-multiset comparison of Spark results with DuckDB results.

Floating-point aggregates may differ in the last bits with summation order,
so rows are matched on their non-float fields first and floats are then
compared with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = ("measurements", "daily_chunks", "device_days", "elevation_replies", "elevation_cache")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _split(row):
    key = tuple("<f>" if isinstance(x, float) else x for x in row)
    return key, tuple(x for x in row if isinstance(x, float))


def _close(a: tuple, b: tuple, rel: float, tol: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=tol) for x, y in zip(a, b))


def mismatches(got: list[tuple], want: list[tuple], rel: float = 1e-9, tol: float = 1e-7) -> tuple[list, list]:
    """Rows of ``got`` and ``want`` left unmatched, equal non-float fields and close floats pairing up."""
    groups: dict = defaultdict(lambda: ([], []))
    for r in got:
        k, f = _split(r)
        groups[repr(k)][0].append((f, r))
    for r in want:
        k, f = _split(r)
        groups[repr(k)][1].append((f, r))
    extra, missing = [], []
    for a, b in groups.values():
        a.sort(key=lambda t: t[0])
        b.sort(key=lambda t: t[0])
        used = [False] * len(b)
        for fa, ra in a:
            hit = next((j for j, (fb, _) in enumerate(b) if not used[j] and _close(fa, fb, rel, tol)), None)
            if hit is None:
                extra.append(ra)
            else:
                used[hit] = True
        missing.extend(rb for j, (_, rb) in enumerate(b) if not used[j])
    return extra, missing


def assert_same_rows(got: list[tuple], want: list[tuple], **tol) -> None:
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    extra, missing = mismatches(got, want, **tol)
    assert not extra and not missing, f"only in result: {extra[:5]}\nonly expected: {missing[:5]}"


def plan_text(df) -> str:
    """The physical plan of ``df`` before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()
