"""Feed normalisers: golden records, edge cases, and the accepted/rejected partition law."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cityflow.operators.counters import parse_counters
from cityflow.operators.normalise import accepted, rejected
from cityflow.operators.parking import parse_parking
from cityflow.operators.stations import STATIONS, STATIONS_SOURCE_TIME, parse_stations
from cityflow.operators.traffic import parse_traffic
from tests.conftest import data_dir, messages

UTC = dt.timezone.utc

STATION = {
    "empty_slots": 17,
    "extra": {"address": "Economista Gay - Constitución", "banking": False, "bonus": False,
              "last_update": 1578482815000, "slots": 20, "status": "OPEN", "uid": 136},
    "free_bikes": 3,
    "id": "1f6b81722ca23ce520f77207b868afa9",
    "latitude": 39.4899091610835,
    "longitude": -0.375701108044157,
    "name": "136_CALLE_ECONOMISTA_GAY",
    "timestamp": "2020-01-08T11:34:20.782000Z",
}


def _station(**changes):
    msg = json.loads(json.dumps(STATION))
    for k, v in changes.items():
        if v is ...:
            msg.pop(k, None)
        else:
            msg[k] = v
    return json.dumps(msg)


def test_station_golden_record_both_stampings(spark):
    df = messages(spark, [json.dumps(STATION)], start="2020-01-08 11:36:00.250000")
    ingest = accepted(parse_stations(df, "ingest"), STATIONS.stored_columns).collect()[0]
    source = accepted(parse_stations(df, "source"), STATIONS_SOURCE_TIME.stored_columns).collect()[0]
    reading = dt.datetime(2020, 1, 8, 11, 34, 20, 782000, tzinfo=UTC)
    assert ingest.modified.astimezone(UTC) == reading
    assert ingest.timestamp.astimezone(UTC) == dt.datetime(2020, 1, 8, 11, 36, 0, tzinfo=UTC)
    assert source.timestamp.astimezone(UTC) == reading
    assert "modified" not in source.asDict()
    assert (ingest.location.lat, ingest.location.lon) == (39.4899091610835, -0.375701108044157)
    assert (ingest.address, ingest.banking, ingest.bonus, ingest.status, ingest.uid) == (
        "Economista Gay - Constitución", False, False, "OPEN", 136)
    assert (ingest.empty_slots, ingest.free_bikes, ingest.name) == (17, 3, "136_CALLE_ECONOMISTA_GAY")
    assert ingest.modified_text == "2020-01-08T11:34:20.782000Z"


@pytest.mark.parametrize(
    "value, accepted_, field, expected",
    [
        (_station(free_bikes="12"), True, "free_bikes", 12),
        (_station(free_bikes=None), True, "free_bikes", None),
        (_station(name=None), True, "name", None),
        (_station(name="a b "), True, "name", "a b "),
        (_station(extra_key="ignored"), True, "id", STATION["id"]),
        (_station(free_bikes=12.5), False, None, None),
        (_station(free_bikes="12.5"), False, None, None),
        (_station(name=...), False, None, None),
        (_station(extra=...), False, None, None),
        (_station(latitude=None), False, None, None),
        (_station(longitude=181.0), False, None, None),
        (_station(timestamp="yesterday"), False, None, None),
        (_station(timestamp=None), False, None, None),
        (json.dumps(STATION)[:60], False, None, None),
        ("[1, 2]", False, None, None),
    ],
)
def test_station_edge_cases(spark, value, accepted_, field, expected):
    parsed = parse_stations(messages(spark, [value]))
    rows = accepted(parsed, STATIONS.stored_columns).collect()
    assert (len(rows) == 1) == accepted_
    if accepted_:
        assert rows[0][field] == expected
    else:
        reason = rejected(parsed).collect()[0].reason
        assert reason


COUNTER = {"modified": "2020-01-20T15:30:00Z", "intensidad": "", "punto_medida": "pm-1", "angulo": "90",
           "ycoord": "725500.5", "xcoord": "4373250.25"}


def _counter(**changes):
    return json.dumps({**COUNTER, **changes})


def test_counter_golden_record(spark):
    row = accepted(parse_counters(messages(spark, [json.dumps(COUNTER)])), ("intensidad", "location", "ycoord", "xcoord")).collect()[0]
    assert row.intensidad == 0
    assert abs(row.location.lon - -0.3782154) < 1e-7 and abs(row.location.lat - 39.4793134) < 1e-7
    assert (row.ycoord, row.xcoord) == ("725500.5", "4373250.25")


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"intensidad": ""}, 0), ({"intensidad": " 12 "}, 12), ({"intensidad": "+12"}, 12), ({"intensidad": 12}, 12),
        ({"intensidad": " "}, None), ({"intensidad": None}, None), ({"intensidad": "12.5"}, None),
        ({"intensidad": "abc"}, None), ({"intensidad": "1_000"}, None), ({"intensidad": 12.9}, None),
        ({"ycoord": "4373250.25", "xcoord": "725500.5"}, None), ({"ycoord": ""}, None),
        ({"modified": "N/A"}, None), ({"punto_medida": ...}, None),
    ],
)
def test_counter_edge_cases(spark, changes, expected):
    msg = {**COUNTER, **{k: v for k, v in changes.items() if v is not ...}}
    for k, v in changes.items():
        if v is ...:
            msg.pop(k)
    rows = accepted(parse_counters(messages(spark, [json.dumps(msg)])), ("intensidad",)).collect()
    assert [r.intensidad for r in rows] == ([] if expected is None else [expected])


PARKING = {"geometry": {"coordinates": [726000, 4374000]}, "properties": {"plazas": "8", "tipo": "type-1", "id": "pk-1"}}


def test_parking_golden_record_and_edges(spark):
    variants = [
        PARKING,
        {**PARKING, "geometry": {"coordinates": [726000, 4374000, 0.0]}},
        {**PARKING, "properties": {**PARKING["properties"], "plazas": " 8"}},
        {**PARKING, "properties": {**PARKING["properties"], "tipo": None}},
        {**PARKING, "properties": {**PARKING["properties"], "plazas": ""}},
        {**PARKING, "properties": {**PARKING["properties"], "plazas": "8.0"}},
        {**PARKING, "properties": {**PARKING["properties"], "plazas": None}},
        {**PARKING, "geometry": None},
        {**PARKING, "geometry": {"coordinates": [726000]}},
        {**PARKING, "geometry": {"coordinates": [4374000, 726000]}},
        {"geometry": PARKING["geometry"], "properties": {"plazas": "8", "tipo": "x"}},
    ]
    parsed = parse_parking(messages(spark, [json.dumps(v) for v in variants]))
    rows = {r.seq: r for r in accepted(parsed, ("seq", "plazas", "tipo", "location")).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].plazas == 8 and abs(rows[1].location.lon - -0.3721595) < 1e-7 and abs(rows[1].location.lat - 39.4859309) < 1e-7
    assert rows[4].tipo is None
    assert sorted(r.seq for r in rejected(parsed).collect()) == list(range(5, 12))


TRAFFIC = {"idtramo": "7", "denominacion": "TRAMO 7", "modified": "2020-01-20T15:30:00Z", "estado": "",
           "coordinates": "[[725000,4372000],[726000,4374000]]"}


def test_traffic_golden_record_and_edges(spark):
    variants = [
        TRAFFIC,
        {**TRAFFIC, "coordinates": "[(725000, 4372000), (726000, 4374000),]"},
        {**TRAFFIC, "coordinates": "[]"},
        {**TRAFFIC, "idtramo": ""},
        {**TRAFFIC, "idtramo": 7, "estado": " 3"},
        {**TRAFFIC, "coordinates": ""},
        {**TRAFFIC, "coordinates": "[[725000,4372000],[7260"},
        {**TRAFFIC, "estado": "x"},
        {**TRAFFIC, "estado": "3.0"},
        {**TRAFFIC, "estado": None},
        {**TRAFFIC, "coordinates": "[[4372000,725000]]"},
        {k: v for k, v in TRAFFIC.items() if k != "estado"},
    ]
    parsed = parse_traffic(messages(spark, [json.dumps(v) for v in variants]))
    rows = {r.seq: r for r in accepted(parsed, ("seq", "idtramo", "estado", "location")).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    first = rows[1]
    assert (first.idtramo, first.estado, first.location.type) == (7, 0, "linestring")
    expected = [[-0.3844505, 39.4681906], [-0.3721595, 39.4859309]]
    for line in (rows[1].location.coordinates, rows[2].location.coordinates):
        assert all(abs(a - b) < 1e-7 for v, w in zip(line, expected) for a, b in zip(v, w))
    assert rows[3].location.coordinates == []
    assert rows[4].idtramo == 0 and (rows[5].idtramo, rows[5].estado) == (7, 3)
    assert sorted(r.seq for r in rejected(parsed).collect()) == list(range(6, 13))


@pytest.mark.parametrize("parse", [parse_stations, parse_counters, parse_parking, parse_traffic])
def test_every_message_lands_once(spark, parse):
    """On the dirty tables, accepted plus rejected is exactly the input, repeats included."""
    feed = {parse_stations: "station", parse_counters: "counter", parse_parking: "parking", parse_traffic: "traffic"}[parse]
    raw = spark.read.parquet(f"{data_dir('odd')}/{feed}_messages.parquet")
    parsed = parse(raw).cache()
    ok = accepted(parsed, ("seq",)).groupBy("seq").count()
    bad = rejected(parsed).groupBy("seq").count()
    both = ok.unionByName(bad).groupBy("seq").agg(F.sum("count").alias("n"))
    expected = raw.groupBy("seq").agg(F.count("*").alias("n"))
    assert both.exceptAll(expected).count() == 0 and expected.exceptAll(both).count() == 0
    assert rejected(parsed).where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0
    parsed.unpersist()
