"""Levelling out places: cheapest plans of small blocks against all plans, and larger networks in several blocks."""

from __future__ import annotations

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from cityflow.operators import transport
from cityflow.operators.transport import cheapest_flow, level_out, settle
from cityflow.plans import analysis
from tests.conftest import data_dir


def test_cheapest_flow_equals_the_best_of_all_plans():
    rng = np.random.default_rng(1)
    for _ in range(150):
        supply = rng.integers(1, 4, rng.integers(1, 4))
        columns = min(rng.integers(1, 4), supply.sum())
        demand = np.ones(columns, int)
        demand[0] += supply.sum() - columns
        cost = rng.integers(0, 9, (len(supply), columns)).astype(float)
        flow = cheapest_flow(cost, supply, demand)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == demand).all() and (flow >= 0).all()
        if supply.sum() < 8:
            a, b = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(columns), demand)
            assert (flow * cost).sum() == min(cost[a, b[list(p)]].sum() for p in itertools.permutations(range(len(a))))


def test_one_search_serves_many_places(monkeypatch):
    """Searches are what a plan's time goes into; one for each place that takes something would be too many."""
    searches, search = [], transport.shortest_ways
    monkeypatch.setattr(transport, "shortest_ways", lambda *a: searches.append(1) or search(*a))
    rng = np.random.default_rng(3)
    places, amount = rng.random((2, 2, 150)), np.full(150, 5)
    flow = cheapest_flow(transport.distances(*places[0], *places[1]), amount, amount)
    assert (flow.sum(axis=0) == 5).all() and (flow.sum(axis=1) == 5).all()
    assert 0 < len(searches) < 50


def network(n: int) -> list[tuple]:
    rng = np.random.default_rng(n)
    at = rng.normal(0, 0.03, (n, 2))
    return [(f"s{i:03}", -0.37 + float(x), 39.47 + float(y), int(b), int(b + e)) for i, ((x, y), b, e) in enumerate(zip(at, rng.integers(0, 15, n), rng.integers(0, 15, n)))]


def check(rows: list[tuple], moves: list) -> None:
    share = Fraction(sum(r[3] for r in rows), sum(r[4] for r in rows))
    change = Counter()
    for m in moves:
        assert m.n >= 1
        change[m.from_id] -= m.n
        change[m.to_id] += m.n
    assert not {m.from_id for m in moves} & {m.to_id for m in moves}
    for key, _, _, units, room in rows:
        left = units + change[key]
        assert left >= 0 and (left == share * room or abs(left - share * room) < 1)


@pytest.mark.parametrize("block", [400, 30])
def test_plans_are_fair_and_nearly_shortest(spark, monkeypatch, block):
    """The exact plan of the whole network is the measure, also where several tasks share the work."""
    monkeypatch.setattr(transport, "BLOCK", block)
    rows = network(120)
    moves = level_out(spark.createDataFrame(rows, "id string, lon double, lat double, units long, room long")).collect()
    check(rows, moves)
    frame = pd.DataFrame(rows, columns=["id", "lon", "lat", "units", "room"])
    share = [Fraction(int(frame["units"].sum()) * r, int(frame["room"].sum())) for r in frame["room"]]
    low, high = (np.array([f(x) for x in share]) for f in (lambda x: x.__floor__(), lambda x: x.__ceil__()))
    units, open_ = frame["units"], high > low
    frame["give"], frame["may_give"] = np.maximum(units - high, 0), ((units >= high) & open_).astype(int)
    frame["take"], frame["may_take"] = np.maximum(low - units, 0), ((units <= low) & open_).astype(int)
    lon, lat = frame["lon"].to_numpy(), frame["lat"].to_numpy()
    least = (settle(frame) * transport.distances(lon, lat, lon, lat)).sum()
    assert least * 0.999 <= sum(m.n * m.metres for m in moves) <= least * (1.001 if block == 400 else 1.1)


def test_level_places_stay_and_real_stations_get_a_fair_plan(spark):
    schema = "id string, lon double, lat double, units long, room long"
    assert level_out(spark.createDataFrame([("a", 0.0, 0.0, 2, 4), ("b", 1.0, 0.0, 3, 6)], schema)).count() == 0
    assert level_out(spark.createDataFrame([], schema)).count() == 0
    moves = analysis.plan_bike_moves(spark, data_dir("sf0.01")).withColumnRenamed("bikes", "n").collect()
    newest = analysis.latest_stations(analysis.records(spark, data_dir("sf0.01"), "stations")).where("empty_slots >= 0 AND free_bikes >= 0").collect()
    check([(s.id, s.lon, s.lat, s.free_bikes, s.free_bikes + s.empty_slots) for s in newest], moves)
