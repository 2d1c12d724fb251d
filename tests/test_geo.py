"""UTM zone 30 north to WGS84: fixed vectors, an independent series, polylines and point encodings."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityflow.functions.geo import (
    parse_point_array,
    parse_point_text,
    parse_vertex_text,
    point_text,
    reproject_line,
    utm_to_lonlat,
    vertices_in_range,
)

# Reference points (easting, northing, latitude, longitude), zone 30 north, WGS84.
VECTORS = [
    (500000, 0, 0.0000000, -3.0000000),
    (500000, 4372000, 39.4976166, -3.0000000),
    (720000, 4368000, 39.4334764, -0.4438368),
    (725000, 4372000, 39.4681906, -0.3844505),
    (725500.5, 4373250.25, 39.4793134, -0.3782154),
    (726000, 4374000, 39.4859309, -0.3721595),
    (730000, 4378000, 39.5208738, -0.3243150),
]


def snyder_inverse(easting: float, northing: float, zone: int = 30) -> tuple[float, float]:
    """Inverse UTM by Snyder's footpoint-latitude series (Map Projections: A Working Manual, 1987)."""
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    x, y = easting - 500000.0, northing
    m = y / k0
    mu = m / (a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    phi1 = (
        mu
        + (3 * e1 / 2 - 27 * e1**3 / 32) * math.sin(2 * mu)
        + (21 * e1**2 / 16 - 55 * e1**4 / 32) * math.sin(4 * mu)
        + (151 * e1**3 / 96) * math.sin(6 * mu)
        + (1097 * e1**4 / 512) * math.sin(8 * mu)
    )
    c1 = ep2 * math.cos(phi1) ** 2
    t1 = math.tan(phi1) ** 2
    n1 = a / math.sqrt(1 - e2 * math.sin(phi1) ** 2)
    r1 = a * (1 - e2) / (1 - e2 * math.sin(phi1) ** 2) ** 1.5
    d = x / (n1 * k0)
    lat = phi1 - (n1 * math.tan(phi1) / r1) * (
        d**2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1**2 - 9 * ep2) * d**4 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1**2 - 252 * ep2 - 3 * c1**2) * d**6 / 720
    )
    lon = (
        d
        - (1 + 2 * t1 + c1) * d**3 / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1**2 + 8 * ep2 + 24 * t1**2) * d**5 / 120
    ) / math.cos(phi1)
    return math.degrees(lon) + 6 * zone - 183, math.degrees(lat)


def _project(spark, points):
    df = spark.createDataFrame([(float(e), float(n)) for e, n in points], "e double, n double")
    return df.select(utm_to_lonlat(F.col("e"), F.col("n")).alias("p")).collect()


def test_fixed_vectors(spark):
    got = _project(spark, [(e, n) for e, n, _, _ in VECTORS])
    for (e, n, lat, lon), row in zip(VECTORS, got):
        assert abs(row.p.lat - lat) < 1e-7 and abs(row.p.lon - lon) < 1e-7, (e, n, row.p)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(690000, 760000), st.floats(4330000, 4420000)), min_size=1, max_size=20))
def test_agrees_with_independent_series(spark, points):
    for (e, n), row in zip(points, _project(spark, points)):
        lon, lat = snyder_inverse(e, n)
        assert abs(row.p.lon - lon) < 1e-7 and abs(row.p.lat - lat) < 1e-7


def test_polyline_text_forms(spark):
    texts = [
        "[[725000,4372000],[726000,4374000]]",
        "[(725000, 4372000), (726000, 4374000),]",
        "[[725000,4372000,12.5],[726000,4374000,0]]",
        "[]",
        "",
        "[[725000,4372000],[726",
        "[[725000,4372000],[abc,1]]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_vertex_text(F.col("t")).alias("v"))
    rows = df.select("t", "v", reproject_line(F.col("v")).alias("line"), vertices_in_range(F.col("v")).alias("ok")).collect()
    by_text = {r.t: r for r in rows}
    expected = [[-0.3844505, 39.4681906], [-0.3721595, 39.4859309]]
    for t in texts[:3]:
        line = by_text[t].line
        assert len(line) == 2 and all(abs(a - b) < 1e-7 for v, w in zip(line, expected) for a, b in zip(v, w)), t
    assert by_text["[]"].v == [] and by_text["[]"].line == [] and by_text["[]"].ok is True
    for t in texts[4:]:
        assert by_text[t].v is None, t


def test_vertex_text_ignores_further_ordinates_and_rejects_what_surrounds_it(spark):
    good = ['[[1, 2, "z"], (3.5, 4e0, 5, 6)]', "[(1,2),]", "[" + "(1, 2), " * 30_000 + "]"]
    bad = ["[(1, 2)] junk", "[(1, 2]]", "[(1, 2) (3, 4)]", "[v]", "[v, (1, 2)]", "[(1, null)]", "(1, 2)", "[,]", "[(1)]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    rows = [r.v for r in df.select("i", parse_vertex_text(F.col("t")).alias("v")).orderBy("i").collect()]
    assert rows[0] == [[1.0, 2.0], [3.5, 4.0]] and rows[1] == [[1.0, 2.0]] and len(rows[2]) == 30_000
    assert rows[3:] == [None] * len(bad)


def test_vertex_range_rejects_swapped_and_short_vertices(spark):
    lines = [[[725000.0, 4372000.0]], [[4372000.0, 725000.0]], [[725000.0]], [[725000.0, None]], [[1000000.0, 0.0]]]
    df = spark.createDataFrame([(x,) for x in lines], "v array<array<double>>")
    assert [r.ok for r in df.select(vertices_in_range(F.col("v")).alias("ok")).collect()] == [True, False, False, False, False]


def test_point_encodings_round_trip(spark):
    pts = [(-0.375701108044157, 39.4899091610835), (-0.0005, 0.0005), (180.0, -90.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    out = df.select(
        "lon", "lat",
        parse_point_text(point_text(F.col("lat"), F.col("lon"))).alias("t"),
        parse_point_array(F.array("lon", "lat")).alias("a"),
    ).collect()
    for r in out:
        assert (r.t.lon, r.t.lat) == (r.lon, r.lat) and (r.a.lon, r.a.lat) == (r.lon, r.lat)
    bad = spark.createDataFrame([("91.0,0.0",), ("abc",), ("1,2,3",), (None,)], "t string")
    assert all(r.p.lon is None and r.p.lat is None for r in bad.select(parse_point_text(F.col("t")).alias("p")).collect())
