"""Row-set comparison of a Spark DataFrame with SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "order_fact",
    "shipment_fact",
    "delivery_address",
    "metric_history",
    "check_history",
    "profile_spec",
    "check_spec",
    "metric_rule",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, float(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9, round_digits: int = 6) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"

    def sort_key(row):
        return tuple(
            (0, "") if v is None else (1, round(float(v), round_digits)) if isinstance(v, (int, float)) and not isinstance(v, bool) else (2, str(v))
            for v in row
        )

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
