"""Reports over the feeds, against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from cityflow.plans import analysis, catalog
from tests.conftest import data_dir


def test_quality_adds_up_to_the_rejects(spark):
    rows = analysis.feed_quality_by_day(spark, data_dir("odd")).collect()
    assert len({(r.feed, r.day, r.rule) for r in rows}) == len(rows)
    total = Counter()
    for r in rows:
        total[r.feed] += r.rejected
    rejects = {"stations": catalog.station_rejects, "counters": catalog.counter_rejects, "parking": catalog.parking_rejects, "traffic": catalog.traffic_rejects}
    assert dict(total) == {f: n for f, job in rejects.items() if (n := job(spark, data_dir("odd")).count())}


def test_availability_equals_a_walk_through_the_minutes(spark):
    t0 = dt.datetime(2026, 3, 1, 21, 30, tzinfo=dt.timezone.utc)
    # Minutes after t0, bikes and docks; the second reading at minute 50 replaces the first, a day passes without any, and then three weeks.
    readings = [("a", 0, 0, 5), ("a", 50, 3, 3), ("a", 50, 0, 6), ("a", 200, 4, 0), ("a", 3200, 1, 1), ("a", 33_210, 1, 1), ("b", 10, 0, 0), (None, 5, 1, 1), ("a", 20, None, 2)]
    rows = [(i, s, bikes, docks, t0 + dt.timedelta(minutes=m)) for i, (s, m, bikes, docks) in enumerate(readings)]
    df = spark.createDataFrame(rows, "seq long, id string, free_bikes long, empty_slots long, modified timestamp")
    want = defaultdict(lambda: [0, 0, 0])
    for start, end, bikes, docks in ((0, 50, 0, 5), (50, 200, 0, 6), (200, 3200, 4, 0), (3200, 33_210, 1, 1)):
        for minute in range(start, end):
            at = t0 + dt.timedelta(minutes=minute, hours=1)
            for k, counts in enumerate((True, bikes == 0, docks == 0)):
                want["a", at.isoweekday(), at.hour][k] += 60 * counts
    got = {(r.id, r.weekday, r.hour): [r.observed_s, r.no_bikes_s, r.no_docks_s] for r in analysis.availability_by_hour(df.repartition(3)).collect()}
    assert got == dict(want)
