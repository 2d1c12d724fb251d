"""Catalogue jobs: explicit parameters, and side outputs evaluated at the same as_of."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cityflow.plans import catalog
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bounded_replays_equal_the_full_replay_restricted(spark):
    d = data_dir("odd")
    t0, t1 = dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 3, 11, tzinfo=UTC)
    period = (F.col("as_of") >= F.lit(t0)) & (F.col("as_of") <= F.lit(t1))
    assert _same(catalog.gauge_history(spark, d, t0, t1), catalog.gauge_history(spark, d).where(period))
    assert _same(catalog.top_free_bikes_history(spark, d, t0, t1), catalog.top_free_bikes_history(spark, d).where(period))


def test_dashboard_map_is_the_overlay_at_the_same_as_of(spark, scratch):
    d = data_dir("odd")
    as_of = dt.datetime(2026, 3, 20, 12, 0, tzinfo=UTC)
    folder = os.path.join(scratch, "map")
    catalog.dashboard_panels(spark, d, as_of, map_folder=folder)
    assert _same(spark.read.parquet(folder), catalog.map_overlay(spark, d, as_of))


def test_explicit_as_of_and_range(spark):
    d = data_dir("odd")
    as_of = dt.datetime(2026, 3, 20, 12, 0, tzinfo=UTC)
    day = catalog.total_free_bikes(spark, d, as_of, catalog.Span(seconds=86400)).first()[0]
    recs = catalog.records(spark, d, "stations")
    lo = as_of - dt.timedelta(days=1)
    want = recs.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") <= F.lit(as_of))).agg(F.sum("free_bikes")).first()[0]
    assert day == want
