"""Bike-share station messages to station records.

Two stampings exist. With ``stamp="ingest"`` (the canonical dashboard table)
``timestamp`` is the ingest time cut to seconds and the source's reading time
becomes ``modified``. With ``stamp="source"`` (the first station job)
``timestamp`` is the source's reading time at full precision and there is no
``modified``.

A message is rejected when it is not a JSON object; when a read key is
missing (``id, name, free_bikes, empty_slots, latitude, longitude, timestamp``
and ``extra.address, banking, bonus, status, uid``); when latitude or
longitude is null or out of range; when ``timestamp`` is not an ISO-8601
date-time with seconds and a zone; or when a non-null count is not an integer.
Explicit nulls in other fields pass, and texts are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.parsing import (
    first_reason,
    iso_instant,
    json_object,
    parse_once,
    missing_keys,
    raw,
    strict_integer,
    to_double,
)
from cityflow.functions.time import ingest_stamp
from cityflow.operators.normalise import FeedSpec, envelope

TOP_KEYS = ("id", "name", "free_bikes", "empty_slots", "latitude", "longitude", "timestamp", "extra")
EXTRA_KEYS = ("address", "banking", "bonus", "status", "uid")

INGEST_TIME_COLUMNS = (
    "seq", "empty_slots", "free_bikes", "id", "name", "modified", "timestamp", "latitude",
    "longitude", "address", "banking", "bonus", "status", "uid", "location",
)
SOURCE_TIME_COLUMNS = tuple(c for c in INGEST_TIME_COLUMNS if c != "modified")


def _count_rule(text, name):
    return (text.isNotNull() & strict_integer(text).isNull(), f"{name} is not an integer")


def parse_stations(messages: DataFrame, stamp: str = "ingest") -> DataFrame:
    """Parse station messages into records with a ``reason`` column (null when accepted)."""
    if stamp not in ("ingest", "source"):
        raise ValueError("stamp must be 'ingest' or 'source'")
    m = parse_once(envelope(messages), "_m", json_object(F.col("value")))
    m = parse_once(m, "_e", json_object(raw(F.col("_m"), "extra")))
    obj, extra = F.col("_m"), F.col("_e")
    lat = to_double(raw(obj, "latitude"))
    lon = to_double(raw(obj, "longitude"))
    source_ts = iso_instant(raw(obj, "timestamp"))
    empty_text, free_text = raw(obj, "empty_slots"), raw(obj, "free_bikes")
    reason = first_reason(
        (obj.isNull(), "not a JSON object"),
        *missing_keys(obj, TOP_KEYS),
        (extra.isNull(), "extra is not an object"),
        *missing_keys(extra, EXTRA_KEYS, "extra."),
        (lat.isNull() | ~lat.between(-90.0, 90.0), "latitude null or out of range"),
        (lon.isNull() | ~lon.between(-180.0, 180.0), "longitude null or out of range"),
        _count_rule(empty_text, "empty_slots"),
        _count_rule(free_text, "free_bikes"),
        (source_ts.isNull(), "timestamp is not an ISO-8601 instant"),
    )
    time_cols = (
        [source_ts.alias("modified"), ingest_stamp(F.col("ingest_ts")).alias("timestamp")]
        if stamp == "ingest"
        else [source_ts.alias("timestamp")]
    )
    return m.select(
        "seq",
        "ingest_ts",
        "value",
        reason.alias("reason"),
        strict_integer(empty_text).alias("empty_slots"),
        strict_integer(free_text).alias("free_bikes"),
        raw(obj, "id").alias("id"),
        raw(obj, "name").alias("name"),
        *time_cols,
        lat.alias("latitude"),
        lon.alias("longitude"),
        raw(extra, "address").alias("address"),
        raw(extra, "banking").try_cast("boolean").alias("banking"),
        raw(extra, "bonus").try_cast("boolean").alias("bonus"),
        raw(extra, "status").alias("status"),
        strict_integer(raw(extra, "uid")).alias("uid"),
        F.struct(lon.alias("lon"), lat.alias("lat")).alias("location"),
        raw(obj, "timestamp").alias("modified_text"),
        strict_integer(raw(extra, "slots")).alias("slots"),
    )


STATIONS = FeedSpec(
    name="stations",
    parse=lambda df: parse_stations(df, "ingest"),
    record_columns=INGEST_TIME_COLUMNS,
    kept_texts=("modified_text", "slots"),
    key="id",
)

STATIONS_SOURCE_TIME = FeedSpec(
    name="stations_source_time",
    parse=lambda df: parse_stations(df, "source"),
    record_columns=SOURCE_TIME_COLUMNS,
    kept_texts=(),
    key="id",
)
