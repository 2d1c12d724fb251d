"""Field types inferred from the messages themselves.

Every message is parsed to a VARIANT, its top-level fields are exploded as
``(key, value)`` pairs, and ``schema_of_variant_agg`` merges the types seen
for each feed and field: a distributed aggregate with partial merging, so the
work scales with the messages and only one row per field reaches the result.
Inferred decimals are widened to DOUBLE, and declared overrides (the station
index's geo-point ``location``) replace inference where given.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import parse_point_array, parse_point_text

# Declared field types that replace inference, per feed (the station index declares its location).
DECLARED_TYPES: Mapping[str, Mapping[str, str]] = {
    "stations": {"location": "STRUCT<lon: DOUBLE, lat: DOUBLE>"},
}


def infer_fields(messages: DataFrame, feed: str, declared: Mapping[str, str] | None = None) -> DataFrame:
    """``feed, field, inferred_type, type, messages`` for one feed's message envelopes.

    ``messages`` counts the parsed messages that carry the field; unparseable
    messages and non-objects are skipped. ``type`` is the inferred type with
    decimals widened to DOUBLE, or the declared type where one is given; a
    declared field that no message carries is listed with its declared type.
    """
    overrides = dict(DECLARED_TYPES.get(feed, {}) if declared is None else declared)
    fields = F.try_variant_get(F.try_parse_json(F.col("value")), "$", "map<string,variant>")
    pairs = messages.select(F.explode(fields).alias("field", "v"))
    inferred = pairs.groupBy("field").agg(
        F.expr("schema_of_variant_agg(v)").alias("inferred_type"), F.count("*").alias("messages")
    )
    widened = F.regexp_replace(F.col("inferred_type"), r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    typed = inferred.withColumn("type", widened)
    if overrides:
        spark = messages.sparkSession
        decl = spark.createDataFrame(list(overrides.items()), "field string, declared string")
        typed = typed.join(F.broadcast(decl), "field", "full_outer").withColumn(
            "type", F.coalesce(F.col("declared"), F.col("type"))
        )
    return typed.select(
        F.lit(feed).alias("feed"),
        "field",
        "inferred_type",
        "type",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
    )


def spark_type(inferred: str) -> str:
    """A DDL type for ``from_json`` from an inferred variant type (objects become structs)."""
    ddl = inferred.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")
    return re.sub(r"DECIMAL\(\d+,\d+\)", "DOUBLE", ddl)


def inferred_schema(fields: DataFrame) -> str:
    """A ``from_json`` schema from the rows of :func:`infer_fields` (fields no message carries are skipped).

    The field table has one row per top-level key, so collecting it is bounded
    by the width of the messages, not by their number.
    """
    rows = fields.where(F.col("inferred_type").isNotNull()).select("field", "inferred_type").collect()
    return ", ".join(f"`{r.field}` {spark_type(r.inferred_type)}" for r in sorted(rows, key=lambda r: r.field))


def _as_declared(field: Column, inferred: str) -> Column:
    """A field declared as a point, from ``"lat,lon"`` text, a ``[lon, lat]`` array or an object with both."""
    if inferred == "STRING":
        return parse_point_text(field)
    if inferred.startswith("ARRAY"):
        return parse_point_array(field.cast("array<double>"))
    return F.struct(field["lon"].cast("double").alias("lon"), field["lat"].cast("double").alias("lat"))


def read_with_inferred_schema(messages: DataFrame, feed: str, declared: Mapping[str, str] | None = None) -> DataFrame:
    """Messages parsed with the field types inferred from the messages themselves.

    Returns ``seq, ingest_ts`` and one column per inferred field; fields whose
    type varies between messages come back as VARIANT. Fields declared as points are read as
    ``struct<lon, lat>``, whichever way the messages write them.
    """
    points = DECLARED_TYPES.get(feed, {}) if declared is None else declared
    fields = infer_fields(messages, feed, {}).cache()
    inferred = {r.field: r.inferred_type for r in fields.where(F.col("field").isin(list(points))).collect()}
    parsed = messages.select("seq", "ingest_ts", F.from_json(F.col("value"), inferred_schema(fields)).alias("_f")).select("seq", "ingest_ts", "_f.*")
    fields.unpersist()
    return parsed.withColumns({f: _as_declared(F.col(f), kind) for f, kind in inferred.items()}) if inferred else parsed
