"""Road-traffic messages to segment records with a reprojected polyline.

``idtramo`` (segment id) and ``estado`` (congestion state) are ``""`` for 0,
else integers as JSON numbers or signed text; anything else rejects.
``coordinates`` is a vertex list held in text, in brackets or tuple
parentheses with an optional trailing comma; each ``[easting, northing, ...]``
vertex is reprojected from UTM zone 30 north in input order, and any vertex
outside the UTM ranges rejects the message. ``"[]"`` is an empty line; empty,
cut-off or non-numeric text rejects. ``timestamp`` is the ingest time cut
to seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import parse_vertex_text, reproject_line, vertices_in_range
from cityflow.functions.parsing import (
    blank_as_zero,
    first_reason,
    iso_instant,
    json_object,
    parse_once,
    missing_keys,
    raw,
)
from cityflow.functions.time import ingest_stamp
from cityflow.operators.normalise import FeedSpec, envelope

KEYS = ("idtramo", "denominacion", "modified", "estado", "coordinates")
COLUMNS = ("seq", "idtramo", "denominacion", "modified", "estado", "timestamp", "location")


def parse_traffic(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Parse traffic messages into records with a ``reason`` column (null when accepted)."""
    m = parse_once(envelope(messages), "_m", json_object(F.col("value")))
    m = parse_once(m, "_v", parse_vertex_text(raw(F.col("_m"), "coordinates")))
    obj, vertices = F.col("_m"), F.col("_v")
    idtramo = blank_as_zero(raw(obj, "idtramo"))
    estado = blank_as_zero(raw(obj, "estado"))
    modified = iso_instant(raw(obj, "modified"))
    reason = first_reason(
        (obj.isNull(), "not a JSON object"),
        *missing_keys(obj, KEYS),
        (vertices.isNull(), "coordinates is not a list of numeric vertices"),
        (~vertices_in_range(vertices), "a vertex is missing an ordinate or lies outside the UTM ranges"),
        (idtramo.isNull(), "idtramo is neither blank nor an integer"),
        (estado.isNull(), "estado is neither blank nor an integer"),
        (modified.isNull(), "modified is not an ISO-8601 instant"),
    )
    return m.select(
        "seq",
        "ingest_ts",
        "value",
        reason.alias("reason"),
        idtramo.alias("idtramo"),
        raw(obj, "denominacion").alias("denominacion"),
        modified.alias("modified"),
        estado.alias("estado"),
        ingest_stamp(F.col("ingest_ts")).alias("timestamp"),
        F.struct(
            F.lit("linestring").alias("type"),
            reproject_line(vertices, zone, northern).alias("coordinates"),
        ).alias("location"),
        raw(obj, "modified").alias("modified_text"),
    )


TRAFFIC = FeedSpec(
    name="traffic",
    parse=parse_traffic,
    record_columns=COLUMNS,
    kept_texts=("modified_text",),
    key="idtramo",
)
