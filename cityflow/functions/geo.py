"""Coordinates: UTM to WGS84, polylines held as text, and point encodings.

The inverse transverse Mercator uses the third-order Krueger series
(L. Krueger 1912; C. F. F. Karney, "Transverse Mercator with an accuracy of
a few nanometers", J. Geodesy 85, 2011), written as built-in Column
arithmetic so a whole table is reprojected inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

# Radius in metres of the sphere that distances are measured on.
EARTH_RADIUS = 6_371_000.0

# Valid UTM ranges: easting in [100000, 1000000), northing in [0, 10000000].
EASTING_MIN, EASTING_MAX = 100000.0, 1000000.0
NORTHING_MIN, NORTHING_MAX = 0.0, 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_RECTIFYING_RADIUS = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Series coefficients (Karney 2011, eqs. 15 and 36, to third order in n).
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


def utm_in_range(easting: Column, northing: Column) -> Column:
    """True when both ordinates lie in the valid UTM ranges (NaN is out of range)."""
    return (
        (easting >= EASTING_MIN)
        & (easting < EASTING_MAX)
        & (northing >= NORTHING_MIN)
        & (northing <= NORTHING_MAX)
        & ~F.isnan(easting)
        & ~F.isnan(northing)
    )


def _rectified(easting: Column, northing: Column, northern: bool) -> tuple[Column, Column]:
    """Normalised (xi', eta') on the sphere after removing the series terms."""
    scale = UTM_K0 * _RECTIFYING_RADIUS
    north = northing if northern else northing - UTM_FALSE_NORTHING_SOUTH
    xi = north / scale
    eta = (easting - UTM_FALSE_EASTING) / scale
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    return xi_p, eta_p


def _lon_lat(xi_p: Column, eta_p: Column, zone: int) -> tuple[Column, Column]:
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(_DELTA, start=1):
        lat = lat + d * F.sin(2 * j * chi)
    central = 6 * zone - 183
    lon = F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p))) + F.lit(float(central))
    return lon, F.degrees(lat)


def utm_to_lonlat(easting: Column, northing: Column, zone: int = 30, northern: bool = True) -> Column:
    """``struct<lon:double,lat:double>`` in WGS84 degrees for a UTM point."""
    xi_p, eta_p = _rectified(easting.cast("double"), northing.cast("double"), northern)
    lon, lat = _lon_lat(xi_p, eta_p, zone)
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def reproject_line(vertices: Column, zone: int = 30, northern: bool = True) -> Column:
    """Reproject ``array<array<double>>`` of ``[easting, northing, ...]`` to ``[[lon, lat], ...]``.

    Vertices keep their order; ordinates past the second are ignored. Two chained
    ``transform`` calls pass intermediate values in a struct, so each series is
    evaluated once per vertex and nothing is exploded or shuffled.
    """

    def rectify(v: Column) -> Column:
        xi_p, eta_p = _rectified(F.get(v, 0), F.get(v, 1), northern)
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def finish(s: Column) -> Column:
        lon, lat = _lon_lat(s["xi"], s["eta"], zone)
        return F.array(lon, lat)

    return F.transform(F.transform(vertices, rectify), finish)


def vertices_in_range(vertices: Column) -> Column:
    """True when every vertex has two non-null ordinates inside the UTM ranges."""
    return F.forall(
        vertices,
        lambda v: F.coalesce(
            (F.size(v) >= 2) & utm_in_range(F.get(v, 0), F.get(v, 1)), F.lit(False)
        ),
    )


_NUMBER = r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"
# A vertex: two numbers, then anything without brackets, within one pair of brackets or parentheses.
_VERTEX = rf"\({_NUMBER},{_NUMBER}(?:,[^\[\]()]*+)?\)|\[{_NUMBER},{_NUMBER}(?:,[^\[\]()]*+)?\]"


def parse_vertex_text(text: Column) -> Column:
    """Parse a vertex list held in text into ``array<array<double>>``: the first two ordinates of each vertex.

    Accepts JSON-style brackets or tuple parentheses and a trailing comma, as in
    ``"[(725000, 4372000), (726000, 4374000),]"``. ``"[]"`` is an empty list; empty,
    cut-off or non-numeric text, and anything around the list, gives null.
    """
    outline = F.regexp_replace(F.regexp_replace(text, _VERTEX, "v"), r"\s+", "")
    first, second = (F.regexp_extract_all(text, F.lit(rf"[\[(]{_NUMBER},{_NUMBER}"), F.lit(i)) for i in (1, 2))
    whole = outline.rlike(r"^\[(?:v,)*+v?\]\z") & (F.regexp_count(outline, F.lit("v")) == F.size(first))
    return F.when(whole, F.zip_with(first, second, lambda a, b: F.array(a.cast("double"), b.cast("double"))))


def parse_first_two(text: Column) -> tuple[Column, Column]:
    """The first two numbers of a JSON array's text, whatever follows them; null unless both are numbers."""
    pattern = rf"^\s*\[{_NUMBER},{_NUMBER}[,\]]"
    return tuple(F.regexp_extract(text, pattern, i).try_cast("double") for i in (1, 2))


def line_touches_box(line: Column, min_lon: float, max_lon: float, min_lat: float, max_lat: float) -> Column:
    """True when a polyline ``[[x, y], ...]`` shares a point with the box, edges included; false for an empty or null line.

    A segment touches the box if their extents overlap in both directions and the box's
    corners don't all lie on one side of the segment's line.
    """

    def touches(p: Column, q: Column) -> Column:
        (x, y), (u, v) = (F.get(p, 0), F.get(p, 1)), (F.get(q, 0), F.get(q, 1))
        sides = [(u - x) * (b - y) - (v - y) * (a - x) for a in (min_lon, max_lon) for b in (min_lat, max_lat)]
        return (
            (F.greatest(x, u) >= min_lon) & (F.least(x, u) <= max_lon) & (F.greatest(y, v) >= min_lat) & (F.least(y, v) <= max_lat)
            & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)
        )

    # The first vertex is joined to itself, so that a line of one vertex counts as a point.
    segments = F.transform(line, lambda q, i: touches(F.get(line, F.greatest(i - 1, F.lit(0))), q))
    return F.coalesce(F.exists(segments, lambda t: t), F.lit(False))


def metres_between(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def point_text(lat: Column, lon: Column) -> Column:
    """The index's geo-point text ``"lat,lon"``, each a round-tripping decimal rendering."""
    return F.concat(lat.cast("string"), F.lit(","), lon.cast("string"))


def point_array(lon: Column, lat: Column) -> Column:
    """The index's geo-point array ``[lon, lat]``."""
    return F.array(lon.cast("double"), lat.cast("double"))


def _valid_point(lon: Column, lat: Column) -> Column:
    return F.struct(
        F.when((lat.between(-90.0, 90.0)) & (lon.between(-180.0, 180.0)), lon).alias("lon"),
        F.when((lat.between(-90.0, 90.0)) & (lon.between(-180.0, 180.0)), lat).alias("lat"),
    )


def parse_point_text(text: Column) -> Column:
    """``struct<lon,lat>`` from ``"lat,lon"`` text; null members when malformed or out of range."""
    parts = F.split(text, ",")
    ok = F.size(parts) == 2
    lat = F.when(ok, F.get(parts, 0).try_cast("double"))
    lon = F.when(ok, F.get(parts, 1).try_cast("double"))
    return _valid_point(lon, lat)


def parse_point_array(arr: Column) -> Column:
    """``struct<lon,lat>`` from a ``[lon, lat]`` array; null members when malformed or out of range."""
    ok = F.size(arr) == 2
    return _valid_point(F.when(ok, F.get(arr, 0)), F.when(ok, F.get(arr, 1)))

