"""Bicycle-parking point features to parking records.

A message is a GeoJSON-style point feature whose coordinates are UTM zone 30
north ``[easting, northing, ...]``; ordinates past the second are ignored.
It rejects on bad JSON, a missing ``geometry``, ``properties.plazas``,
``properties.tipo`` or ``properties.id``, a null geometry, fewer than two
numeric ordinates, a point outside the UTM ranges, or a ``plazas`` that is
not an integer (a blank ``plazas`` is a reject, never 0). ``timestamp`` is
the ingest time cut to seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import parse_first_two, utm_in_range, utm_to_lonlat
from cityflow.functions.parsing import (
    first_reason,
    json_object,
    parse_once,
    missing_keys,
    raw,
    strict_integer,
)
from cityflow.functions.time import ingest_stamp
from cityflow.operators.normalise import FeedSpec, envelope

PROPERTY_KEYS = ("plazas", "tipo", "id")
COLUMNS = ("seq", "timestamp", "plazas", "tipo", "id", "location")


def parse_parking(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Parse parking messages into records with a ``reason`` column (null when accepted)."""
    m = parse_once(envelope(messages), "_m", json_object(F.col("value")))
    m = parse_once(m, "_g", json_object(raw(F.col("_m"), "geometry")))
    m = parse_once(m, "_p", json_object(raw(F.col("_m"), "properties")))
    obj, props = F.col("_m"), F.col("_p")
    easting, northing = parse_first_two(raw(F.col("_g"), "coordinates"))
    plazas = strict_integer(raw(props, "plazas"))
    reason = first_reason(
        (obj.isNull(), "not a JSON object"),
        *missing_keys(obj, ("geometry", "properties")),
        (F.col("_g").isNull(), "geometry is not an object"),
        *missing_keys(F.col("_g"), ("coordinates",), "geometry."),
        (props.isNull(), "properties is not an object"),
        *missing_keys(props, PROPERTY_KEYS, "properties."),
        (easting.isNull() | northing.isNull(), "fewer than two coordinates"),
        (~utm_in_range(easting, northing), "point outside the UTM ranges"),
        (plazas.isNull(), "plazas is not an integer"),
    )
    return m.select(
        "seq",
        "ingest_ts",
        "value",
        reason.alias("reason"),
        ingest_stamp(F.col("ingest_ts")).alias("timestamp"),
        plazas.alias("plazas"),
        raw(props, "tipo").alias("tipo"),
        raw(props, "id").alias("id"),
        utm_to_lonlat(easting, northing, zone, northern).alias("location"),
    )


PARKING = FeedSpec(
    name="parking",
    parse=parse_parking,
    record_columns=COLUMNS,
    kept_texts=(),
    key="id",
)
