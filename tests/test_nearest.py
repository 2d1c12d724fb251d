"""Nearest places against a comparison with every place, and the reports built on it."""

from __future__ import annotations

import math
import random

from cityflow.operators.nearest import nearest_place
from cityflow.plans import analysis
from tests.conftest import data_dir


def metres(a: tuple, b: tuple) -> float:
    (lon, lat), (u, v) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((v - lat) / 2) ** 2 + math.cos(lat) * math.cos(v) * math.sin((u - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_equals_a_comparison_with_all(spark):
    rng = random.Random(4)
    near_home = lambda spread: (-0.37 + rng.gauss(0, spread), 39.47 + rng.gauss(0, spread))
    anywhere = lambda: (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
    places = [near_home(0.05) for _ in range(300)] + [anywhere() for _ in range(60)] + [(179.99, 10.0), (-179.99, 60.0), (0.0, 90.0), (0.0, -90.0)]
    places += places[:20]
    points = [near_home(0.1) for _ in range(200)] + [anywhere() for _ in range(200)] + [(-179.99, 10.0), (180.0, 60.0), (77.0, 89.9), places[0]]
    here = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1.0)], "k int, lon double, lat double")
    there = spark.createDataFrame([(f"s{i:03}", *p) for i, p in enumerate(places)] + [("a", 1.0, None)], "id string, lon double, lat double")
    got = {r.k: r for r in nearest_place(here, "k", there, "id").collect()}
    assert set(got) == set(range(len(points)))
    for i, p in enumerate(points):
        least, first = min((round(metres(p, q), 4), f"s{j:03}") for j, q in enumerate(places))
        assert abs(got[i].metres - least) < 0.01 and got[i].id == first
    assert nearest_place(here, "k", there.limit(0), "id").count() == 0


def test_station_sites_cover_every_counter_once(spark):
    d = data_dir("odd")
    rows = analysis.new_station_sites(spark, d).collect()
    counters = analysis.records(spark, d, "counters")
    assert {r.punto_medida for r in rows} == {r[0] for r in counters.select("punto_medida").where("punto_medida IS NOT NULL").distinct().collect()}
    assert len({r.punto_medida for r in rows}) == len(rows) and all(r.metres >= 0 for r in rows)
    assert sum(r.readings for r in rows) == counters.select("punto_medida", "modified").where("punto_medida IS NOT NULL").distinct().count()
