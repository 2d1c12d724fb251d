"""Comparing a Spark result with a DuckDB result as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

MESSAGE_TABLES = (
    "station_messages",
    "counter_messages",
    "parking_messages",
    "traffic_messages",
    "station_snapshots",
    "poll_targets",
)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in MESSAGE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    """Plain comparable values: instants as UTC epoch micros, structs and lists as tuples."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 5))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (1, float(v))
    return (4, str(v))


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(normalise(x) for x in row) for row in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> str | None:
    """None when both multisets match within ``tol``; else a short description of the first mismatch."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for x, y in zip(a, b):
        if not close(x, y, tol):
            return f"first differing rows:\n  {x}\n  {y}"
    return None
