"""Bicycle-counter messages to counter records.

``intensidad`` (cyclists counted) is ``""`` for 0, else an integer given as a
JSON number or as text with optional sign and surrounding white space;
anything else rejects. The feed names its ordinates the other way round:
``ycoord`` is the UTM easting and ``xcoord`` the northing, both in zone 30
north. Points outside the UTM ranges (which includes ordinates sent in
conventional x/y order) reject, as do an unparseable ``modified``, bad JSON
and missing keys. ``timestamp`` is the ingest time cut to seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import utm_in_range, utm_to_lonlat
from cityflow.functions.parsing import (
    blank_as_zero,
    first_reason,
    iso_instant,
    json_object,
    parse_once,
    missing_keys,
    raw,
    to_double,
)
from cityflow.functions.time import ingest_stamp
from cityflow.operators.normalise import FeedSpec, envelope

KEYS = ("modified", "intensidad", "punto_medida", "angulo", "ycoord", "xcoord")
COLUMNS = (
    "seq", "modified", "intensidad", "punto_medida", "angulo", "timestamp", "ycoord", "xcoord", "location",
)


def parse_counters(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Parse counter messages into records with a ``reason`` column (null when accepted)."""
    m = parse_once(envelope(messages), "_m", json_object(F.col("value")))
    obj = F.col("_m")
    count = blank_as_zero(raw(obj, "intensidad"))
    easting = to_double(raw(obj, "ycoord"))
    northing = to_double(raw(obj, "xcoord"))
    modified = iso_instant(raw(obj, "modified"))
    reason = first_reason(
        (obj.isNull(), "not a JSON object"),
        *missing_keys(obj, KEYS),
        (easting.isNull(), "ycoord (easting) is not a number"),
        (northing.isNull(), "xcoord (northing) is not a number"),
        (~utm_in_range(easting, northing), "point outside the UTM ranges"),
        (count.isNull(), "intensidad is neither blank nor an integer"),
        (modified.isNull(), "modified is not an ISO-8601 instant"),
    )
    return m.select(
        "seq",
        "ingest_ts",
        "value",
        reason.alias("reason"),
        modified.alias("modified"),
        count.alias("intensidad"),
        raw(obj, "punto_medida").alias("punto_medida"),
        raw(obj, "angulo").alias("angulo"),
        ingest_stamp(F.col("ingest_ts")).alias("timestamp"),
        raw(obj, "ycoord").alias("ycoord"),
        raw(obj, "xcoord").alias("xcoord"),
        utm_to_lonlat(easting, northing, zone, northern).alias("location"),
        raw(obj, "modified").alias("modified_text"),
    )


COUNTERS = FeedSpec(
    name="counters",
    parse=parse_counters,
    record_columns=COLUMNS,
    kept_texts=("modified_text",),
    key="punto_medida",
)
