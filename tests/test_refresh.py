"""The timer-driven refresh publishes panel and map sets at the clock's as_of."""

from __future__ import annotations

import datetime as dt
import os
import time

from cityflow.plans import catalog
from cityflow.plans import dashboard as dash
from cityflow.plans.feeds import FEEDS
from cityflow.plans.stream_catalog import map_refresh_history
from cityflow.sources.messages import ingest_span
from cityflow.streaming.refresh import start_refresh
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)


def test_refresh_publishes_panels_and_map(spark, scratch):
    d = data_dir("odd")
    tables = {f: catalog.records(spark, d, f) for f in ("stations", "traffic", "counters", "parking")}
    panels_q, map_q = start_refresh(
        spark, lambda: tables, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
        panel_seconds=1, map_seconds=1, clock=lambda batch_id: AS_OF,
    )
    try:
        deadline = time.time() + 120
        while time.time() < deadline and (panels_q.lastProgress is None or map_q.lastProgress is None):
            time.sleep(0.5)
        time.sleep(1)
    finally:
        panels_q.stop()
        map_q.stop()
    panels = spark.read.parquet(os.path.join(scratch, "out", "panels"))
    one = panels.where(panels.batch_id == panels.agg({"batch_id": "min"}).first()[0]).drop("as_of", "batch_id")
    want = dash.panels(tables["stations"], AS_OF)
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "out", "map")).count() > 0


def test_map_history_covers_all_data_with_one_row_per_state(spark):
    data = data_dir("sf0.001")
    rows = map_refresh_history(spark, data).collect()
    first = min(ingest_span(spark, data, feed)[0] for feed in FEEDS)
    assert 0 <= (min(r.shown_from for r in rows).astimezone(dt.timezone.utc) - first).total_seconds() <= 180
    states = sorted((r.layer, r.entity, r.shown_from, r.shown_until) for r in rows)
    assert all(a[:2] != b[:2] or a[3] < b[2] for a, b in zip(states, states[1:]))
