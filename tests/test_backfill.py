"""Backfill into stored tables: counts per feed and day, and a rerun that changes nothing."""

from __future__ import annotations

from cityflow.plans import backfill as bf
from tests.conftest import data_dir


def _snapshot(spark, root):
    out = {}
    for feed in ("stations", "counters", "parking", "traffic"):
        out[feed] = sorted(tuple(r) for r in spark.read.parquet(bf.stored_path(root, feed)).groupBy("date").count().collect())
        out[feed + "_q"] = spark.read.parquet(bf.quarantine_path(root, feed)).count()
    return out


def test_backfill_counts_and_rerun(spark, scratch):
    d = data_dir("odd")
    report = bf.backfill(spark, d, scratch)
    rows = report.collect()
    assert {r.feed for r in rows} == {"stations", "counters", "parking", "traffic"}
    stored = {r.feed: 0 for r in rows}
    for r in rows:
        stored[r.feed] += r.stored
    raw = spark.read.parquet(f"{d}/station_messages.parquet").count()
    q = spark.read.parquet(bf.quarantine_path(scratch, "stations")).count()
    assert stored["stations"] + q == raw
    before = _snapshot(spark, scratch)
    again = bf.backfill(spark, d, scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert _snapshot(spark, scratch) == before
    assert all(r.stored > 0 for r in rows)
