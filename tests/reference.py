"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("holiday_rules", "holiday_feed", "locale_labels", "calendar_requests",
          "legacy_calendar", "postings", "work_tickets", "orders", "lineitem", "events")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v == 0.0:
        return 0.0  # -0.0 and 0.0 are one value (Spark normalises grouping keys)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _round_floats(row):
    return tuple(round(x, 4) if isinstance(x, float) else x for x in row)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()]
    ref_rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    want = [tuple(_norm(v) for v in r) for r in ref_rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows vs reference {len(want)}"
    got.sort(key=lambda r: _sort_key(_round_floats(r)))
    want.sort(key=lambda r: _sort_key(_round_floats(r)))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
