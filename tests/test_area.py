"""The dashboard's area filter: lines against boxes point by point, and the whole dashboard."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from cityflow.functions.geo import line_touches_box
from cityflow.plans import catalog
from tests.conftest import data_dir

BOX = (0.0, 4.0, 0.0, 3.0)


def slow_touch(line: list, box: tuple) -> bool:
    """Clip each segment to the box, direction by direction, in exact arithmetic."""
    for (x, y), (u, v) in zip([line[0], *line], line) if line else []:
        low, high = Fraction(0), Fraction(1)
        for start, end, least, most in ((x, u, *box[:2]), (y, v, *box[2:])):
            start, step = Fraction(start), Fraction(end) - Fraction(start)
            if step == 0:
                low, high = (low, high) if least <= start <= most else (Fraction(1), Fraction(0))
            else:
                a, b = sorted(((Fraction(least) - start) / step, (Fraction(most) - start) / step))
                low, high = max(low, a), min(high, b)
        if low <= high:
            return True
    return False


def test_lines_touch_a_box_as_clipping_finds(spark):
    rng = random.Random(2)
    lines = [[[float(rng.randrange(-4, 9)), float(rng.randrange(-4, 8))] for _ in range(rng.randrange(5))] for _ in range(2000)]
    # Through the box with no vertex inside, along an edge, through a corner, around the box.
    lines += [[[-1.0, 1.0], [9.0, 2.0]], [[-5.0, 3.0], [9.0, 3.0]], [[3.0, 4.0], [5.0, 2.0]], [[-1.0, -1.0], [-1.0, 9.0], [9.0, 9.0]], []]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line array<array<double>>")
    got = {r.i for r in df.where(line_touches_box(F.col("line"), *BOX)).collect()}
    assert got == {i for i, line in enumerate(lines) if slow_touch(line, BOX)}
    assert {2000, 2001, 2002} <= got and not {2003, 2004} & got


def test_a_box_around_all_records_filters_nothing(spark):
    d = data_dir("odd")
    as_of = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)
    rows = catalog.filtered_dashboard(spark, d, as_of, (-180.0, 180.0, -90.0, 90.0))
    panels, features = rows.where("coordinates IS NULL"), rows.where("coordinates IS NOT NULL")
    shown = catalog.dashboard_panels(spark, d, as_of)
    assert sorted(panels.select(*shown.columns).collect(), key=str) == sorted(shown.collect(), key=str)
    overlay = catalog.map_overlay(spark, d, as_of).select("label", "entity", "timestamp", F.col("value").cast("double"), "coordinates")
    assert sorted(map(tuple, features.select("panel", "name", "timestamp", "value", "coordinates").collect()), key=str) == sorted(map(tuple, overlay.collect()), key=str)


def test_the_filter_comes_before_the_newest_record(spark):
    d = data_dir("sf0.01")
    inside = catalog.filtered_dashboard(spark, d).where("panel = 'Traffic Status'")
    everywhere = catalog.map_overlay(spark, d).where("label = 'Traffic Status'")
    assert 0 < inside.count() < everywhere.count()
    assert all(slow_touch(r.coordinates, catalog.AREA) for r in inside.collect())
