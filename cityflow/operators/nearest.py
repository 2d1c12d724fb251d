"""Nearest places on the globe, searched through ever smaller cells.

Points are put on a sphere in space, where a straight line orders places as the great circle does and where
nothing wraps around. Space is cut into cubes, each level's into smaller ones. For every
point, a cube is followed only if its nearest corner or face could hold a closer place than one that is
known from another cube; so each point meets few cubes at any level, and no point meets all places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions.geo import EARTH_RADIUS, metres_between

# Edges of the cubes in metres, from more than the globe's width down.
EDGES = (16_777_216, 1_048_576, 65_536, 4_096, 256)
# Allowance in metres for rounding when cubes are ruled out.
SLACK = 0.01

AXES = ("x", "y", "z")


def _in_space(lon: Column, lat: Column) -> list[Column]:
    """Coordinates in metres from a corner of the cube around the globe."""
    across = F.cos(F.radians(lat))
    on_unit = across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))
    return [((c + 1) * EARTH_RADIUS).alias(axis) for axis, c in zip(AXES, on_unit)]


def _cube(edge: int, point: str = "") -> Column:
    return F.struct(*[F.floor(F.col(point + a) / edge).alias(a) for a in AXES])


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def nearest_place(points: DataFrame, key: str, places: DataFrame, place_key: str) -> DataFrame:
    """``(key, place_key, metres)``: the place nearest to every point, at any distance; equally near ones by the smaller key.

    Both tables have ``lon`` and ``lat`` in degrees. Keys of points must be unique. Points or places with a null position take no part, and without any
    place there are no rows.
    """
    known = "lon IS NOT NULL AND lat IS NOT NULL"
    here = points.where(known).select(F.col(key).alias("_point"), F.struct("lon", "lat", *_in_space(F.col("lon"), F.col("lat"))).alias("p"))
    # Of the places at one spot only the first can be nearest.
    there = places.where(known).groupBy("lon", "lat").agg(F.min(place_key).alias("_place")).select("*", *_in_space(F.col("lon"), F.col("lat")))
    followed = here.withColumn("cube", F.struct(*[F.lit(0).cast("long").alias(a) for a in AXES]))
    for wider, edge in zip(EDGES, EDGES[1:]):
        # One place stands for each cube: the nearest place is no farther than it.
        cubes = there.groupBy(_cube(edge).alias("inner")).agg(F.min(F.struct(*AXES)).alias("one"))
        outer = F.struct(*[F.floor(F.col(f"inner.{a}") * edge / wider).alias(a) for a in AXES])
        met = followed.join(cubes.withColumn("cube", outer), "cube")
        at_most = _length([F.col(f"p.{a}") - F.col(f"one.{a}") for a in AXES])
        low = [F.col(f"inner.{a}") * edge for a in AXES]
        at_least = _length([F.greatest(c - F.col(f"p.{a}"), F.col(f"p.{a}") - c - edge, F.lit(0.0)) for a, c in zip(AXES, low)])
        best = F.min(at_most).over(Window.partitionBy("_point"))
        followed = met.withColumn("best", best).where(at_least <= F.col("best") + SLACK).select("_point", "p", F.col("inner").alias("cube"))
    metres = metres_between(F.col("p.lon"), F.col("p.lat"), F.col("lon"), F.col("lat"))
    found = followed.join(there.withColumn("cube", _cube(EDGES[-1])), "cube").groupBy("_point").agg(F.min(F.struct(metres.alias("metres"), "_place")).alias("n"))
    return found.select(F.col("_point").alias(key), F.col("n._place").alias(place_key), F.col("n.metres").alias("metres"))
