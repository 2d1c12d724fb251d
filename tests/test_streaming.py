"""Streams equal batch: several micro-batches, restarts, replayed batches, rate limits, latest state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cityflow.operators.normalise import accepted
from cityflow.operators.layers import latest_stations
from cityflow.operators.stations import STATIONS
from cityflow.sources import snapshots
from cityflow.streaming import feeds as sfeeds
from cityflow.streaming import latest as slatest
from cityflow.streaming import snapshots as ssnap
from cityflow.streaming.sources import land_messages, message_stream, snapshot_stream
from tests.conftest import data_dir


def _station_messages(spark):
    return spark.read.parquet(f"{data_dir('odd')}/station_messages.parquet")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batch_records(spark):
    return accepted(STATIONS.parse(_station_messages(spark)), STATIONS.record_columns)


def test_stream_equals_batch_over_many_batches_and_a_replay(spark, scratch):
    msgs = _station_messages(spark)
    first, second = msgs.where("seq % 2 = 0"), msgs.where("seq % 2 = 1")
    landing, tables, ckpt = (os.path.join(scratch, x) for x in ("landing", "tables", "ckpt"))
    land_messages(first, landing, 700)
    q = sfeeds.start_feed_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, tables, ckpt)
    q.awaitTermination()
    assert len(q.recentProgress) >= 2
    # More messages arrive; the last committed batch is also made to replay on restart.
    second.write.mode("append").option("maxRecordsPerFile", "700").parquet(landing)
    commits = os.path.join(ckpt, "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for marker in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, marker)):
            os.remove(os.path.join(commits, marker))
    q = sfeeds.start_feed_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, tables, ckpt)
    q.awaitTermination()
    stored = sfeeds.read_stored(spark, tables, STATIONS)
    assert _same_rows(stored, _batch_records(spark))
    quarantined = sfeeds.read_quarantine(spark, tables, STATIONS)
    assert stored.count() + quarantined.count() == msgs.count()


def test_rate_limit_bounds_rows_per_batch(spark, scratch):
    msgs = _station_messages(spark)
    limit = 1000
    landing, tables, ckpt = (os.path.join(scratch, x) for x in ("landing", "tables", "ckpt"))
    land_messages(msgs, landing, limit)
    q = sfeeds.start_feed_stream(message_stream(spark, landing, max_files_per_trigger=1), STATIONS, tables, ckpt)
    q.awaitTermination()
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    n = msgs.count()
    assert sorted(sizes, reverse=True) == [limit] * (n // limit) + [n % limit] * (n % limit > 0)
    assert _same_rows(sfeeds.read_stored(spark, tables, STATIONS), _batch_records(spark))


def test_a_rate_limited_backlog_is_worked_off_side_by_side(spark, monkeypatch):
    from cityflow.plans import stream_catalog

    limit, start, started = 500, sfeeds.start_feed_stream, []
    monkeypatch.setattr(sfeeds, "start_feed_stream", lambda *a, **k: started.append(start(*a, **k)) or started[-1])
    got = stream_catalog.stream_rate_limited_ingest(spark, data_dir("odd"), limit)
    n = _station_messages(spark).count()
    files = -(-n // limit)
    sizes = [[p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] for q in started]
    assert len(sizes) == min(stream_catalog.LANES, files) > 1
    assert max(map(len, sizes)) == -(-files // len(sizes))
    assert sorted(sum(sizes, []), reverse=True) == [limit] * (n // limit) + [n % limit] * (n % limit > 0)
    assert _same_rows(got, _batch_records(spark))


def test_one_failing_feed_leaves_the_others(spark, scratch):
    """The counter table is a file that isn't Parquet, made up for the test."""
    import shutil

    from cityflow.plans import stream_catalog
    from cityflow.sources.messages import FEED_TABLES

    for feed, table in FEED_TABLES.items():
        shutil.copyfile(f"{data_dir('odd')}/{table}.parquet", os.path.join(scratch, f"{table}.parquet"))
    with open(os.path.join(scratch, "counter_messages.parquet"), "wb") as f:
        f.write(b"PAR1 broken PAR1")
    counts = {r.feed: r["count"] for r in stream_catalog.stream_all_feeds(spark, scratch).groupBy("feed").count().collect()}
    assert counts == {f: spark.read.parquet(os.path.join(scratch, f"{t}.parquet")).count() for f, t in FEED_TABLES.items() if f != "counters"}


def test_fanout_tap_has_one_line_per_stored_record(spark, scratch):
    landing, tables, ckpt = (os.path.join(scratch, x) for x in ("landing", "tables", "ckpt"))
    land_messages(_station_messages(spark), landing, 1500)
    q = sfeeds.start_feed_stream(message_stream(spark, landing, max_files_per_trigger=1), STATIONS, tables, ckpt, tap=True)
    q.awaitTermination()
    tap = spark.read.text(sfeeds.tap_path(tables, STATIONS.name))
    assert tap.count() == sfeeds.read_stored(spark, tables, STATIONS).count()


def test_latest_state_ignores_arrival_order(spark, scratch):
    msgs = _station_messages(spark)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "latest", "ckpt"))
    # Newest messages land first, oldest last.
    land_messages(msgs.orderBy(F.col("ingest_ts").desc()).coalesce(1), landing, 400)
    q = slatest.start_latest_stream(message_stream(spark, landing, max_files_per_trigger=3), STATIONS, table, ckpt)
    q.awaitTermination()
    got = slatest.read_latest(spark, table).select("id", "seq", "timestamp", "name", "empty_slots", "free_bikes", "lon", "lat")
    want = latest_stations(accepted(STATIONS.parse(msgs), STATIONS.stored_columns))
    assert _same_rows(got, want)


def test_snapshot_split_stream_equals_batch(spark, scratch):
    snaps = spark.read.parquet(f"{data_dir('sf0.1')}/station_snapshots.parquet")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    snaps.write.option("maxRecordsPerFile", "3").parquet(landing)
    q = ssnap.start_snapshot_split(snapshot_stream(spark, landing, max_files_per_trigger=2), out, ckpt)
    q.awaitTermination()
    assert _same_rows(ssnap.read_split(spark, out), snapshots.split_snapshots(snaps))


def test_feeds_run_independently_from_their_own_checkpoints(spark, scratch):
    from cityflow.plans.feeds import FEEDS
    from cityflow.sources.messages import FEED_TABLES

    tables, landing = os.path.join(scratch, "tables"), os.path.join(scratch, "landing")
    for feed in FEEDS:
        land_messages(spark.read.parquet(f"{data_dir('odd')}/{FEED_TABLES[feed]}.parquet"), os.path.join(landing, feed), 600)

    def start(feed):
        stream = message_stream(spark, os.path.join(landing, feed), max_files_per_trigger=1)
        return sfeeds.start_feed_stream(stream, FEEDS[feed], tables, os.path.join(scratch, "ckpt", feed))

    start("stations").awaitTermination()  # one feed runs and stops on its own first
    for q in [start(feed) for feed in FEEDS]:
        q.awaitTermination()
    for feed, spec in FEEDS.items():
        raw = spark.read.parquet(f"{data_dir('odd')}/{FEED_TABLES[feed]}.parquet")
        assert _same_rows(sfeeds.read_stored(spark, tables, spec), accepted(spec.parse(raw), spec.record_columns)), feed


def test_snapshots_flow_through_published_messages_into_stations(spark, scratch):
    """Split stream publishes numbered messages; the station stream stores them like the direct batch job."""
    from cityflow.plans import catalog

    snaps = spark.read.parquet(f"{data_dir('sf0.1')}/station_snapshots.parquet")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    snaps.write.option("maxRecordsPerFile", "5").parquet(landing)
    ssnap.start_snapshot_split(snapshot_stream(spark, landing, max_files_per_trigger=1), out, os.path.join(ckpt, "split")).awaitTermination()
    published = message_stream(spark, os.path.join(out, "messages"), max_files_per_trigger=2)
    tables = os.path.join(scratch, "tables")
    sfeeds.start_feed_stream(published, STATIONS, tables, os.path.join(ckpt, "stations")).awaitTermination()
    stored = sfeeds.read_stored(spark, tables, STATIONS).drop("seq")
    direct = catalog.ingest_snapshots_to_stations(spark, data_dir("sf0.1")).drop("snapshot_id", "pos")
    assert stored.count() > 0 and _same_rows(stored, direct)


def test_stream_jobs_read_tables_stored_as_folders(spark, scratch):
    """A table written by Spark is a folder of part files; the stream jobs read it like a single file."""
    from cityflow.plans import stream_catalog

    folder_dir = os.path.join(scratch, "data")
    raw = _station_messages(spark)
    raw.repartition(4).write.parquet(os.path.join(folder_dir, "station_messages.parquet"))
    assert _same_rows(stream_catalog.stream_station_feed(spark, folder_dir), _batch_records(spark))
    latest = stream_catalog.stream_latest_stations(spark, folder_dir)
    assert latest.count() == _batch_records(spark).where("id is not null").select("id").distinct().count()


def test_latest_state_resumes_after_restart(spark, scratch):
    msgs = _station_messages(spark)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "latest", "ckpt"))
    land_messages(msgs.where("seq % 3 = 0"), landing, 500)
    slatest.start_latest_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, table, ckpt).awaitTermination()
    msgs.where("seq % 3 <> 0").write.mode("append").option("maxRecordsPerFile", "500").parquet(landing)
    slatest.start_latest_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, table, ckpt).awaitTermination()
    got = slatest.read_latest(spark, table).select("id", "seq", "timestamp", "name", "empty_slots", "free_bikes", "lon", "lat")
    want = latest_stations(accepted(STATIONS.parse(msgs), STATIONS.stored_columns))
    assert _same_rows(got, want)


def test_snapshot_split_replay_adds_nothing(spark, scratch):
    snaps = spark.read.parquet(f"{data_dir('sf0.1')}/station_snapshots.parquet")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    snaps.write.option("maxRecordsPerFile", "4").parquet(landing)
    ssnap.start_snapshot_split(snapshot_stream(spark, landing, max_files_per_trigger=2), out, ckpt).awaitTermination()
    commits = os.path.join(ckpt, "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for marker in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, marker)):
            os.remove(os.path.join(commits, marker))
    ssnap.start_snapshot_split(snapshot_stream(spark, landing, max_files_per_trigger=2), out, ckpt).awaitTermination()
    split = ssnap.read_split(spark, out)
    assert _same_rows(split, snapshots.split_snapshots(snaps))
    published = spark.read.parquet(os.path.join(out, "messages"))
    assert published.count() == published.select("snapshot_id", "seq").distinct().count()


def test_latest_state_keeps_few_versions(spark, scratch):
    msgs = _station_messages(spark)
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "latest", "ckpt"))
    land_messages(msgs, landing, 400)
    q = slatest.start_latest_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, table, ckpt)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    versions = [d for d in os.listdir(table) if d.startswith("version=")]
    assert len(versions) == 2
    got = slatest.read_latest(spark, table).select("id", "seq", "timestamp", "name", "empty_slots", "free_bikes", "lon", "lat")
    assert _same_rows(got, latest_stations(accepted(STATIONS.parse(msgs), STATIONS.stored_columns)))
