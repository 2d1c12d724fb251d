"""Splitting landed snapshots into station messages, and polling targets with an injected fetcher."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cityflow.plans import catalog
from cityflow.sources import snapshots
from tests.conftest import data_dir

UTC = dt.timezone.utc
SCHEMA = "snapshot_id bigint, target_id bigint, url string, fetched_at timestamp, status int, content_type string, body string"


def _body(stations):
    return json.dumps({"network": {"id": "n", "stations": stations}})


def _snapshots(spark, rows):
    t = dt.datetime(2026, 3, 1, 10, 0, 3, tzinfo=UTC)
    data = [(i, 1, "http://x", t + dt.timedelta(seconds=300 * i), status, "application/json", body) for i, (status, body) in enumerate(rows, 1)]
    return spark.createDataFrame(data, SCHEMA)


def test_split_counts_statuses_and_null_elements(spark):
    many = [{"id": str(i)} for i in range(40)]
    rows = [
        (200, _body([])),
        (200, _body([{"id": "a"}])),
        (200, _body(many)),
        (200, _body([{"id": "a"}, None, {"id": "b"}])),
        (404, "<html>not found</html>"),
        (500, None),
        (301, _body([{"id": "moved"}])),
        (200, _body([{"id": "a"}])[:25]),
        (200, json.dumps({"network": {}})),
        (200, _body(many)),
    ]
    df = _snapshots(spark, rows)
    split = snapshots.split_snapshots(df)
    counts = {r.snapshot_id: r.n for r in split.groupBy("snapshot_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {2: 1, 3: 40, 4: 3, 10: 40}
    third = {r.pos: r.value for r in split.where("snapshot_id = 4").collect()}
    assert third[1] == "" and json.loads(third[0]) == {"id": "a"} and json.loads(third[2]) == {"id": "b"}
    quarantined = {r.snapshot_id for r in snapshots.unsplittable_snapshots(df).collect()}
    assert quarantined == {8, 9}


def test_elements_keep_their_json_and_bodies_are_whole(spark):
    elements = [{"a": 12.0}, "x", "", None, 5, '{"a":1}', [1]]
    rows = [(200, _body(elements)), (200, _body(elements) + "] junk"), (200, _body(elements).replace('"', "'")), (200, "[" + _body(elements) + "]")]
    df = _snapshots(spark, rows)
    split = snapshots.split_snapshots(df).collect()
    values = [r.value for r in sorted(split, key=lambda r: r.pos)]
    assert {r.snapshot_id for r in split} == {1} and values[3] == "" and "12.0" in values[0]
    assert [json.loads(v or "null") for v in values] == elements
    assert {r.snapshot_id for r in snapshots.unsplittable_snapshots(df).collect()} == {2, 3, 4}


def test_every_message_has_its_own_number(spark):
    df = _snapshots(spark, [(200, _body([{"id": "a"}, None, {"id": "b"}])), (200, _body([])), *[(200, _body([{"id": "c"}]))] * 400])
    split = snapshots.split_snapshots(df)
    msgs = snapshots.as_messages(split, 100).collect()
    assert [m.seq for m in sorted(msgs, key=lambda m: (m.snapshot_id, m.pos))] == list(range(100, 503))
    assert sorted(snapshots.as_messages(split.orderBy(F.rand(3)), 100).collect()) == sorted(msgs)


def test_due_polls_and_fetch_with_stub(spark):
    targets = spark.createDataFrame(
        [(1, "stations", "https://a/{network}", 300, 5, 15, True, True), (2, "stations", "https://b/{network}.json", 900, 5, 30, False, False)],
        "target_id bigint, feed string, url_template string, period_s int, connect_timeout_s int, read_timeout_s int, "
        "follow_redirects boolean, enabled boolean",
    )
    start = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
    polls = snapshots.due_polls(targets, start, start + dt.timedelta(minutes=15), "city")
    assert polls.count() == 4  # enabled target only, at 0, 5, 10 and 15 minutes
    assert snapshots.due_polls(targets, start, start - dt.timedelta(minutes=1), "city").count() == 0

    def stub(url, connect_timeout, read_timeout, follow_redirects):
        # A made-up response for the test; no network is used.
        return 200, {"Content-Type": "application/json"}, _body([{"id": url}]), None

    landed = snapshots.land_snapshots(snapshots.fetch_polls(polls, stub)).collect()
    assert {r.url for r in landed} == {"https://a/city"} and {r.status for r in landed} == {200}
    assert len({r.snapshot_id for r in landed}) == 4


def test_polls_due_between_follow_each_period(spark):
    targets = spark.createDataFrame(
        [(1, "stations", "https://a/{network}", 300, 5, 15, True, True), (2, "stations", "https://b/{network}", 900, 5, 30, False, True)],
        "target_id bigint, feed string, url_template string, period_s int, connect_timeout_s int, read_timeout_s int, "
        "follow_redirects boolean, enabled boolean",
    )
    t = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)  # a multiple of 300 s and of 900 s
    due = lambda a, b: sorted((r.target_id, r.due_at.astimezone(UTC)) for r in snapshots.polls_due_between(targets, a, b, "x").collect())
    assert due(t - dt.timedelta(seconds=5), t) == [(1, t), (2, t)]
    assert due(t, t + dt.timedelta(seconds=5)) == []
    assert [x for x in due(t, t + dt.timedelta(minutes=15)) if x[0] == 1] == [(1, t + dt.timedelta(minutes=m)) for m in (5, 10, 15)]


def test_late_ticks_lose_no_poll(spark, scratch):
    import os

    from cityflow.streaming.snapshots import start_poller

    targets = spark.createDataFrame(
        [(1, "stations", "https://a/{network}", 300, 5, 15, True, True)],
        "target_id bigint, feed string, url_template string, period_s int, connect_timeout_s int, read_timeout_s int, "
        "follow_redirects boolean, enabled boolean",
    )
    t0 = dt.datetime(2026, 3, 1, 10, 0, 1, tzinfo=UTC)
    # Batches of 20 s, 14 minutes, 1 s and 8 minutes.
    start, seconds = 0, os.path.join(scratch, "ticks")

    def stub(url, connect_timeout, read_timeout, follow_redirects):
        # A made-up response for the test; no network is used.
        return 200, {"Content-Type": "application/json"}, _body([{"id": "a"}]), None

    for length in (20, 840, 1, 480):
        tick = F.timestamp_micros(F.lit(int(t0.timestamp()) * 1_000_000) + F.col("id") * 1_000_000).alias("timestamp")
        spark.range(start, start + length, 1, 1).select(tick).write.mode("append").parquet(seconds)
        start += length
        q = start_poller(spark, targets, os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt"), "city", tick_seconds=1, fetch=stub,
                         ticks=spark.readStream.schema("timestamp timestamp").parquet(seconds))
        q.processAllAvailable()
        q.stop()
    landed = spark.read.parquet(os.path.join(scratch, "landed"))
    # Due at 10:05, 10:10, 10:15 and 10:20, each once.
    assert landed.count() == landed.select("snapshot_id").distinct().count() == 4
    assert snapshots.split_snapshots(landed.drop("batch_id", "headers", "error")).count() == 4


def test_elements_keep_large_snapshot_ids(spark, scratch):
    """One snapshot with an id of 63 bits, made up for the test."""
    import datetime as dt
    import json
    import os

    from cityflow.plans import catalog

    station = {"id": "s1", "name": "A", "free_bikes": 1, "empty_slots": 2, "timestamp": "2026-03-01T10:00:00Z", "latitude": 39.4, "longitude": -0.3,
               "extra": {"address": "x", "banking": False, "bonus": False, "last_update": 1, "slots": 3, "status": "OPEN", "uid": 1}}
    big, at = (1 << 62) + 5, dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(big, 1, "u", at, 200, "application/json", json.dumps({"network": {"stations": [station, station]}}))]
    schema = "snapshot_id long, target_id long, url string, fetched_at timestamp, status int, content_type string, body string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "station_snapshots.parquet"))
    out = catalog.ingest_snapshots_to_stations(spark, scratch).collect()
    assert sorted((r.snapshot_id, r.pos) for r in out) == [(big, 0), (big, 1)]


def test_recorded_answers_are_taken_as_the_poller_would(spark):
    ok = (10, 20, 200, [], "page")

    def moved(to="https://b", name="Location"):
        return (10, 20, 301, [(name, to)], "moved")

    cases = {
        "plain": ([ok], 1, 0, ("landed", 200, "page", 30)),
        "redirect": ([moved(), moved(name="LOCATION"), ok], 1, 0, ("landed", 200, "page", 90)),
        "redirect to nowhere": ([moved("")], 1, 0, ("landed", 301, "moved", 30)),
        "redirect not followed": ([moved(), ok], 2, 0, ("landed", 301, "moved", 30)),
        "last redirect": ([moved()], 1, 0, ("landed", 301, "moved", 30)),
        "just in time": ([(5000, 15000, 503, None, None)], 1, 0, ("landed", 503, None, 20000)),
        "late": ([(5001, 1, 200, [], "x")], 1, 0, ("connect_timeout", None, None, None)),
        "slow": ([moved(), (1, 15001, 200, [], "x")], 1, 0, ("read_timeout", None, None, None)),
        "never connects": ([(None, None, None, None, None)], 1, 0, ("connect_timeout", None, None, None)),
        "never answers": ([(5, None, None, None, None)], 1, 0, ("read_timeout", None, None, None)),
        "no status": ([(5, 5, None, None, "x")], 1, 0, ("read_timeout", None, None, None)),
        "no answer": ([], 1, 0, ("connect_timeout", None, None, None)),
        "null answer": ([moved(), None], 1, 0, ("connect_timeout", None, None, None)),
        "switched off": ([ok], 3, 0, ("not_polled", None, None, None)),
        "unknown": ([ok], 9, 0, ("not_polled", None, None, None)),
        "not due": ([ok], 1, 150, ("not_polled", None, None, None)),
    }
    t = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
    rows = [
        (i, target, "https://a", t + dt.timedelta(seconds=late), [a and ("https://a", *a) for a in answers])
        for i, (answers, target, late, _) in enumerate(cases.values())
    ]
    exchanges = spark.createDataFrame(rows, f"exchange_id bigint, target_id bigint, url string, requested_at timestamp, answers {snapshots.ANSWERS}")
    targets = spark.createDataFrame(
        [(1, 300, 5, 15, True, True), (2, 300, 5, 15, False, True), (3, 300, 5, 15, True, False)],
        "target_id bigint, period_s int, connect_timeout_s int, read_timeout_s int, follow_redirects boolean, enabled boolean",
    )
    got = {r.exchange_id: r for r in snapshots.poll_recorded(exchanges, targets).withColumn("us", F.unix_micros("fetched_at")).collect()}
    start = int(t.timestamp() * 1000)
    found = {name: (got[i].outcome, got[i].status, got[i].body, got[i].us and got[i].us // 1000 - start) for i, name in enumerate(cases)}
    assert found == {name: want for name, (*_, want) in cases.items()}


def test_recorded_polls_store_what_their_snapshots_hold(spark):
    rows = catalog.ingest_recorded_polls(spark, data_dir("sf0.01")).collect()
    assert {r.outcome for r in rows if r.stored is None} <= {"not_polled", "connect_timeout", "read_timeout"}
    assert any(r.stored for r in rows) and all(not r.stored for r in rows if r.status != 200)
