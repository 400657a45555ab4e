"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("series_points", "period_points", "feed_requests", "feed_payloads", "indicator_catalog",
          "orders", "lineitem")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(_norm(v))
    return tuple(exact), floats


def _close(a: list, b: list, rel: float) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            return False
        if math.isnan(x) or math.isnan(y):
            if not (math.isnan(x) and math.isnan(y)):
                return False
        elif not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
            return False
    return True


def bag_difference(got_rows, want_rows, rel: float = 1e-9):
    """Rows of each side without a partner on the other: exact on every
    non-float value, floats within ``rel``."""
    groups: dict = {}
    for r in want_rows:
        exact, floats = _split(r)
        groups.setdefault(exact, []).append(floats)
    extra = []
    for r in got_rows:
        exact, floats = _split(r)
        candidates = groups.get(exact, [])
        for i, cand in enumerate(candidates):
            if len(cand) == len(floats) and _close(cand, floats, rel):
                candidates.pop(i)
                break
        else:
            extra.append(r)
    missing = [(k, f) for k, fl in groups.items() for f in fl]
    return missing, extra


def assert_same_bag(spark_df, folder: str, sql: str, digits: int = 9, ordered_by: list[str] | None = None):
    """The Spark result equals the reference rows as a bag (floats within a
    relative 10**-digits); with ``ordered_by``, the Spark rows must also be sorted
    on those columns."""
    cols, ref = duckdb_rows(folder, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    missing, extra = bag_difference([tuple(r) for r in got_rows], ref, 10.0 ** -digits)
    assert not missing and not extra, f"missing={missing[:5]} extra={extra[:5]}"
    if ordered_by:
        idx = [spark_df.columns.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got_rows]

        def sortable(k):
            return tuple((x is not None, x) for x in k)

        assert keys == sorted(keys, key=sortable), "rows are not in the required order"
    return got_rows
