"""Exported documents in the index's shape, and reading their point locations back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cityflow.operators import documents as docs
from cityflow.operators.counters import COUNTERS, parse_counters
from cityflow.operators.normalise import accepted
from cityflow.operators.stations import STATIONS, parse_stations
from cityflow.operators.traffic import TRAFFIC, parse_traffic
from tests.conftest import data_dir, messages
from tests.test_normalisers import COUNTER, STATION, TRAFFIC as TRAFFIC_MSG


def test_station_document_shape(spark):
    recs = accepted(parse_stations(messages(spark, [json.dumps(STATION)], start="2026-03-01 23:30:00.900")), STATIONS.stored_columns)
    doc = json.loads(docs.station_documents(recs).first().doc)
    assert list(doc) == ["empty_slots", "free_bikes", "id", "name", "modified", "timestamp", "latitude", "longitude",
                         "address", "banking", "bonus", "status", "uid", "location"]
    assert doc["timestamp"] == "2026-03-02T00:30:00.000+01:00"
    assert doc["modified"] == STATION["timestamp"]
    assert doc["location"] == "39.4899091610835,-0.375701108044157"


def test_counter_and_traffic_documents(spark):
    c = accepted(parse_counters(messages(spark, [json.dumps(COUNTER)])), COUNTERS.stored_columns)
    cdoc = json.loads(docs.counter_documents(c).first().doc)
    assert cdoc["intensidad"] == 0 and cdoc["angulo"] == "90" and len(cdoc["location"]) == 2
    assert abs(cdoc["location"][0] - -0.3782154) < 1e-7 and abs(cdoc["location"][1] - 39.4793134) < 1e-7
    t = accepted(parse_traffic(messages(spark, [json.dumps({**TRAFFIC_MSG, "denominacion": None})])), TRAFFIC.stored_columns)
    tdoc = json.loads(docs.traffic_documents(t).first().doc)
    assert list(tdoc) == ["idtramo", "denominacion", "modified", "estado", "timestamp", "location"]
    assert tdoc["denominacion"] is None and tdoc["location"]["type"] == "linestring"
    assert len(tdoc["location"]["coordinates"]) == 2


def test_geo_points_round_trip_exactly(spark):
    """Law: a point read back from its document equals the stored location exactly."""
    raw = spark.read.parquet(f"{data_dir('odd')}/station_messages.parquet")
    recs = accepted(parse_stations(raw), STATIONS.stored_columns)
    back = docs.geo_points(docs.station_documents(recs), "stations")
    joined = recs.select("seq", F.col("location.lon").alias("lon0"), F.col("location.lat").alias("lat0")).join(back, "seq")
    assert joined.where((F.col("lon") != F.col("lon0")) | (F.col("lat") != F.col("lat0"))).count() == 0
    assert back.count() == recs.count()


def test_write_documents_as_json_lines(spark, scratch):
    c = accepted(parse_counters(messages(spark, [json.dumps(COUNTER)] * 3)), COUNTERS.stored_columns)
    path = f"{scratch}/docs"
    docs.write_documents(docs.counter_documents(c), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 3 and all(json.loads(x)["punto_medida"] == "pm-1" for x in lines)
