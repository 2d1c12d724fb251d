"""Outages against a walk along each station's readings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cityflow.plans.analysis import outages

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def slow_outages(rows: list[tuple]) -> list[tuple]:
    out = []
    for key in {r[0] for r in rows}:
        began, most = None, None
        for _, at, missing in sorted((r for r in rows if r[0] == key and r[2] is not None), key=lambda r: r[1]):
            if missing > 0:
                began, most = began or at, max(missing, most or 0)
            elif began:
                out.append((key, began, at, most))
                began, most = None, None
        if began:
            out.append((key, began, None, most))
    return sorted(out, key=str)


def test_runs_cross_days_and_skip_unknown_readings(spark):
    rng = random.Random(6)
    rows = [
        (f"s{i % 3}", START + dt.timedelta(minutes=rng.randrange(60 * 24 * 9)), rng.choice([None, -1, 0, *[1 + i % 2] * (i % 3 * 9)]))
        for i in range(900)
    ]
    rows = list({r[:2]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "id string, modified timestamp, missing long")
    us = lambda c: F.unix_micros(c)
    got = outages(df, F.col("missing") > 0, F.col("missing")).select("id", us("began"), us("ended"), "docks").collect()
    micros = lambda t: t and int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    assert sorted(map(tuple, got), key=str) == sorted(((i, micros(a), micros(b), n) for i, a, b, n in slow_outages(rows)), key=str)
