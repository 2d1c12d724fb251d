"""Stored records as JSON documents in the dashboard index's original shape.

Stations carry ``location`` as ``"lat,lon"`` text; counters and parking as a
``[lon, lat]`` array; traffic as ``{"type": "linestring", "coordinates": ...}``.
Time stamps are rendered at the fixed ``+01:00`` offset with whole seconds,
and nulls are written as ``null``. ``read_point`` reads either point encoding
back into one ``lon``/``lat`` form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import parse_point_array, parse_point_text, point_array, point_text
from cityflow.functions.time import index_stamp_text

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _doc(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def station_documents(records: DataFrame) -> DataFrame:
    """``seq, doc`` for stored station records (ingest-time stamping, with ``modified_text``)."""
    return records.select(
        "seq",
        _doc(
            F.col("empty_slots"),
            F.col("free_bikes"),
            F.col("id"),
            F.col("name"),
            F.col("modified_text").alias("modified"),
            index_stamp_text(F.col("timestamp")).alias("timestamp"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("address"),
            F.col("banking"),
            F.col("bonus"),
            F.col("status"),
            F.col("uid"),
            point_text(F.col("location.lat"), F.col("location.lon")).alias("location"),
        ).alias("doc"),
    )


def counter_documents(records: DataFrame) -> DataFrame:
    """``seq, doc`` for stored counter records."""
    return records.select(
        "seq",
        _doc(
            F.col("modified_text").alias("modified"),
            F.col("intensidad"),
            F.col("punto_medida"),
            F.col("angulo"),
            index_stamp_text(F.col("timestamp")).alias("timestamp"),
            F.col("ycoord"),
            F.col("xcoord"),
            point_array(F.col("location.lon"), F.col("location.lat")).alias("location"),
        ).alias("doc"),
    )


def parking_documents(records: DataFrame) -> DataFrame:
    """``seq, doc`` for stored parking records."""
    return records.select(
        "seq",
        _doc(
            index_stamp_text(F.col("timestamp")).alias("timestamp"),
            F.col("plazas"),
            F.col("tipo"),
            F.col("id"),
            point_array(F.col("location.lon"), F.col("location.lat")).alias("location"),
        ).alias("doc"),
    )


def traffic_documents(records: DataFrame) -> DataFrame:
    """``seq, doc`` for stored traffic records."""
    return records.select(
        "seq",
        _doc(
            F.col("idtramo"),
            F.col("denominacion"),
            F.col("modified_text").alias("modified"),
            F.col("estado"),
            index_stamp_text(F.col("timestamp")).alias("timestamp"),
            F.struct(F.lit("linestring").alias("type"), F.col("location.coordinates").alias("coordinates")).alias(
                "location"
            ),
        ).alias("doc"),
    )


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write documents as JSON lines (one document per line) to a folder."""
    docs.select("doc").write.mode(mode).text(path)


def read_point(doc: Column) -> Column:
    """``struct<lon,lat>`` from a document's ``location``: ``"lat,lon"`` text or ``[lon, lat]``.

    Null members when the location is null, malformed, or outside
    latitude [-90, 90] / longitude [-180, 180].
    """
    loc = F.get_json_object(doc, "$.location")
    as_array = parse_point_array(F.from_json(loc, "array<double>"))
    as_text = parse_point_text(loc)
    return F.when(F.startswith(F.ltrim(loc), F.lit("[")), as_array).otherwise(as_text)


def geo_points(docs: DataFrame, feed: str) -> DataFrame:
    """``feed, seq, lon, lat`` read back from exported documents."""
    p = read_point(F.col("doc"))
    return docs.select(F.lit(feed).alias("feed"), "seq", p["lon"].alias("lon"), p["lat"].alias("lat"))
