"""Dashboard panels, layers and replays on small hand-built station records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cityflow.functions.time import minutes, months
from cityflow.operators import aggregates as agg
from cityflow.operators import layers, replay
from cityflow.plans import dashboard as dash

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=UTC)
SCHEMA = (
    "seq bigint, id string, name string, empty_slots bigint, free_bikes bigint, timestamp timestamp, "
    "location struct<lon:double,lat:double>"
)


def stations(spark, rows):
    """Rows of (seq, id, name, empty, free, seconds before AS_OF)."""
    data = [
        (seq, sid, name, e, f, AS_OF - dt.timedelta(seconds=back), (-0.37 - seq / 1000, 39.47 + seq / 1000))
        for seq, sid, name, e, f, back in rows
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_range_ends_inclusive_and_repeats_count(spark):
    df = stations(spark, [(1, "a", "A", 10, 1, 300), (2, "a", "A", 20, 2, 0), (2, "a", "A", 20, 2, 0), (3, "b", "B", 5, 5, 301)])
    assert agg.total(df, "empty_slots", AS_OF, minutes(5)).first()[0] == 50
    assert agg.total(df, "free_bikes", AS_OF, minutes(5)).first()[0] == 5


def test_no_rows_in_range(spark):
    df = stations(spark, [(1, "a", "A", 10, 1, 3600)])
    assert agg.total(df, "empty_slots", AS_OF, minutes(5)).first()[0] == 0
    row = agg.mean_with_percent(df, "free_bikes", AS_OF, minutes(7)).first()
    assert row.avg_free_bikes is None and row.percent is None
    assert agg.top_names(agg.sum_by_name(df, AS_OF, minutes(7)), "free_bikes").count() == 0
    g = agg.gauge(df, "free_bikes", AS_OF, minutes(5), agg.FREE_BIKES_STOPS, agg.FREE_BIKES_COLORS).first()
    assert (g.total, g.band, g.color) == (0, 0, "green")


def test_gauge_bands(spark):
    totals = spark.createDataFrame([(x,) for x in (-5, 0, 999, 1000, 1999, 2000, 5000, 9999)], "t bigint")
    bands = [r.b for r in totals.select(agg.gauge_band(F.col("t"), agg.EMPTY_SLOTS_STOPS).alias("b")).collect()]
    assert bands == [0, 0, 0, 1, 1, 2, 2, 2]
    bands = [r.b for r in totals.select(agg.gauge_band(F.col("t"), agg.FREE_BIKES_STOPS).alias("b")).collect()]
    assert bands == [0, 0, 0, 0, 0, 1, 1, 2]


def test_mean_and_percent(spark):
    df = stations(spark, [(1, "a", "A", 10, None, 10), (2, "b", "B", 20, 4, 20)])
    row = agg.mean_with_percent(df, "free_bikes", AS_OF, minutes(7)).first()
    assert (row.avg_free_bikes, row.percent) == (4.0, 0.04)


def test_top_five_by_name_with_ties_and_shared_names(spark):
    rows = [(i, f"id{i}", name, 0, free, 10) for i, (name, free) in enumerate(
        [("b", 5), ("a", 5), ("c", 7), ("a ", 1), ("A", 2), ("d", 3), ("e", 3), (None, 100)], start=1)]
    rows.append((20, "id20", "c", 0, 1, 20))  # a second station named "c"
    df = stations(spark, rows)
    top = [tuple(r) for r in agg.top_names(agg.sum_by_name(df, AS_OF, minutes(7)), "free_bikes").collect()]
    assert top == [(1, "c", 8), (2, "a", 5), (3, "b", 5), (4, "d", 3), (5, "e", 3)]


def test_latest_ties_go_to_greater_seq(spark):
    df = stations(spark, [(1, "a", "old", 1, 1, 60), (3, "a", "new", 3, 3, 0), (2, "a", "mid", 2, 2, 0), (4, None, "x", 0, 0, 0)])
    out = layers.latest_stations(agg.in_window(df, AS_OF, months(7))).collect()
    assert [(r.id, r.seq, r.name) for r in out] == [("a", 3, "new")]


def test_two_ids_one_name_are_two_features_one_table_row(spark):
    df = stations(spark, [(1, "a", "same", 1, 4, 0), (2, "b", "same", 1, 6, 0)])
    assert layers.latest_stations(df).count() == 2
    assert [tuple(r) for r in agg.top_names(agg.sum_by_name(df, AS_OF, minutes(7)), "free_bikes").collect()] == [(1, "same", 10)]


def test_ramp_and_traffic_colours(spark):
    df = stations(spark, [(1, "a", "A", 0, 2, 0), (2, "b", "B", 0, 6, 0), (3, "c", "C", 0, None, 0)])
    ramp = {r.id: r.ramp for r in layers.station_ramp_layer(layers.latest_stations(df)).collect()}
    assert ramp == {"a": 0.0, "b": 1.0, "c": None}
    flat = stations(spark, [(1, "a", "A", 0, 3, 0), (2, "b", "B", 0, 3, 0)])
    assert {r.ramp for r in layers.station_ramp_layer(layers.latest_stations(flat)).collect()} == {0.0}
    states = spark.createDataFrame([(x,) for x in (-1, 0, 1, 2, 3, 4, 9)], "estado bigint")
    colours = [r.c for r in states.select(layers.step_color(F.col("estado")).alias("c")).collect()]
    assert colours == [None, "#40d01f", "#FF0000", "#FF0000", "#FF0000", "#FF0000", "#FF0000"]


def test_viewport_filters_latest_not_history(spark):
    df = stations(spark, [(1, "a", "A", 0, 0, 60), (5, "a", "A", 0, 0, 0)])
    layer = layers.latest_stations(df)
    lon, lat = layer.first().lon, layer.first().lat
    assert layers.in_viewport(layer, lon, lon, lat, lat).count() == 1
    assert layers.in_viewport(layer, lon - 1, lon - 0.5, lat, lat).count() == 0


def _brute_force_gauges(df, instants):
    out = {}
    for t in instants:
        e = agg.total(df, "empty_slots", t, minutes(5)).first()[0]
        f = agg.total(df, "free_bikes", t, minutes(5)).first()[0]
        m = agg.mean_with_percent(df, "free_bikes", t, minutes(7)).first()[0]
        out[t] = (e, f, m)
    return out


def test_gauge_history_matches_per_instant_evaluation(spark):
    rows = [(i, f"id{i % 3}", f"N{i % 4}", i % 7, i % 5, 37 * i) for i in range(1, 60)]
    df = stations(spark, rows)
    t0, t1 = AS_OF - dt.timedelta(minutes=40), AS_OF + dt.timedelta(minutes=5)
    got = replay.gauge_history(spark, df, t0, t1, 300, minutes(5), minutes(7)).collect()
    instants = [t0 + dt.timedelta(seconds=300 * k) for k in range(10)]
    assert len(got) == len(instants)
    expected = _brute_force_gauges(df, instants)
    for r in got:
        t = r.as_of.astimezone(UTC)
        assert (r.total_empty_slots, r.total_free_bikes) == expected[t][:2]
        assert (r.avg_free_bikes is None and expected[t][2] is None) or abs(r.avg_free_bikes - expected[t][2]) < 1e-12


def test_top_history_matches_per_instant_top(spark):
    rows = [(i, f"id{i % 6}", f"N{i % 6}", 0, (i * 7) % 11, 23 * i) for i in range(1, 80)]
    df = stations(spark, rows)
    t0, t1 = AS_OF - dt.timedelta(minutes=30), AS_OF
    got = {}
    for r in replay.top_history(df, t0, t1, "free_bikes", 300, minutes(7)).collect():
        got.setdefault(r.as_of.astimezone(UTC), []).append((r.rank, r.name, r.total))
    for k in range(7):
        t = t0 + dt.timedelta(seconds=300 * k)
        want = [tuple(x) for x in agg.top_names(agg.sum_by_name(df, t, minutes(7)), "free_bikes").collect()]
        assert sorted(got.get(t, [])) == want


def test_panels_union_shape(spark):
    df = stations(spark, [(1, "a", "A", 1200, 100, 0), (2, "b", "B", 10, 10, 400)])
    rows = {(r.panel, r.rank): r for r in dash.panels(df, AS_OF).collect()}
    assert rows[("empty_slots_gauge", None)].value == 1200.0 and rows[("empty_slots_gauge", None)].band == 1
    assert rows[("free_bikes_percent", None)].value == (100 + 10) / 2 / 100
    assert rows[("top_free_bikes", 1)].name == "A" and rows[("top_free_bikes", 2)].name == "B"
    assert dash.panels(df, AS_OF).schema.simpleString() == "struct<panel:string,rank:int,name:string,value:double,band:int>"


def test_latest_at_instants_matches_per_instant_latest(spark):
    """Short range, so records expire between refreshes; compared with the layer built at each instant."""
    rows = [(i, f"id{i % 4}", "N", 0, i, 53 * i + (i % 3) * 400) for i in range(1, 60)]
    df = stations(spark, rows)
    t0, t1 = AS_OF - dt.timedelta(minutes=60), AS_OF
    span = minutes(10)
    got = replay.latest_at_instants(df, "id", ["free_bikes", "name"], t0, t1, 180, span).collect()
    by_instant = {}
    for r in got:
        by_instant.setdefault(r.as_of.astimezone(UTC), set()).add((r.id, r.seq, r.free_bikes))
    for k in range(21):
        t = t0 + dt.timedelta(seconds=180 * k)
        want = {(r.id, r.seq, r.free_bikes) for r in layers.latest_stations(agg.in_window(df, t, span)).collect()}
        assert by_instant.get(t, set()) == want, t


def test_global_filter_applies_to_every_panel(spark):
    df = stations(spark, [(1, "a", "A", 1500, 10, 0), (2, "b", "B", 700, 20, 0)])
    rows = {(r.panel, r.rank): r for r in dash.panels(df, AS_OF, where=F.col("id") == "b").collect()}
    assert rows[("empty_slots_gauge", None)].value == 700.0 and rows[("empty_slots_gauge", None)].band == 0
    assert rows[("top_free_bikes", 1)].name == "B" and ("top_free_bikes", 2) not in rows


def test_history_layer_has_every_reading(spark):
    df = stations(spark, [(i, f"id{i}", "N", 0, 0, 10 * i) for i in range(1, 8)])
    assert dash.history_stations(df, AS_OF, minutes(9)).count() == 7


def test_panel_history_matches_panels_at_each_instant(spark):
    rows = [(i, f"id{i % 5}", f"N{i % 5}", (i * 13) % 40, (i * 7) % 30, 29 * i) for i in range(1, 90)]
    df = stations(spark, rows)
    t0, t1 = AS_OF - dt.timedelta(minutes=30), AS_OF
    hist = dash.panel_history(spark, df, t0, t1, 300)
    for k in range(7):
        t = t0 + dt.timedelta(seconds=300 * k)
        got = hist.where(F.col("as_of") == F.lit(t)).drop("as_of")
        want = dash.panels(df, t)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, t


def test_hot_station_with_a_third_of_all_readings(spark):
    """One id holds a third of the rows; results match a plain-Python brute force."""
    rows = [(i, "hot" if i % 3 == 0 else f"id{i % 17}", "HOT" if i % 3 == 0 else f"N{i % 17}", i % 11, i % 13, 7 * i) for i in range(1, 601)]
    df = stations(spark, rows)
    newest = {}
    for seq, sid, name, e, f, back in rows:
        key = (-back, seq)
        if sid not in newest or key > newest[sid][0]:
            newest[sid] = (key, seq)
    got = {r.id: r.seq for r in layers.latest_stations(df).collect()}
    assert got == {k: v[1] for k, v in newest.items()}
    sums = {}
    for seq, sid, name, e, f, back in rows:
        if back <= 420:
            sums[name] = sums.get(name, 0) + f
    assert {r.name: r.free_bikes for r in agg.sum_by_name(df, AS_OF, minutes(7)).collect()} == sums
    t0, t1 = AS_OF - dt.timedelta(minutes=30), AS_OF
    at = replay.latest_at_instants(df, "id", ["free_bikes"], t0, t1, 180, minutes(10)).where(F.col("id") == "hot").collect()
    for r in at:
        t = r.as_of.astimezone(UTC)
        live = [(seq, back) for seq, sid, _, _, _, back in rows if sid == "hot" and AS_OF - dt.timedelta(seconds=back) <= t
                and AS_OF - dt.timedelta(seconds=back) >= t - dt.timedelta(minutes=10)]
        assert r.seq == min(live, key=lambda x: (x[1], -x[0]))[0]
