"""Streaming jobs as functions of ``(spark, data_dir)``.

Each job reads the named message table of ``data_dir`` as a file stream, runs
until everything available is processed (``availableNow``), and returns the
stored result read back. Output, checkpoints and any spooled input go to a
fresh run folder under the session's work root. In production the same
``start_*`` functions run with a processing-time trigger on a landing folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.normalise import accepted
from cityflow.plans import catalog
from cityflow.plans import dashboard as dash
from cityflow.plans.feeds import FEEDS
from cityflow.session import run_folder
from cityflow.sources.messages import FEED_TABLES, ingest_span, read_messages, table_path
from cityflow.sources.tables import read_or_empty
from cityflow.streaming import changes as schanges
from cityflow.streaming import feeds as sfeeds
from cityflow.streaming import latest as slatest
from cityflow.streaming import snapshots as ssnap
from cityflow.streaming.refresh import refresh_once
from cityflow.streaming.sources import land_messages, message_stream, snapshot_stream, table_location

log = logging.getLogger(__name__)

# Streams that work off a backlog of rate-limited messages side by side.
LANES = 8

STREAM_LATEST_COLUMNS = {
    "stations": ("id", "seq", "timestamp", "name", "empty_slots", "free_bikes", "lon", "lat"),
    "traffic": ("idtramo", "seq", "timestamp", "denominacion", "estado", "modified", "coordinates"),
    "counters": ("punto_medida", "seq", "timestamp", "intensidad", "modified", "lon", "lat"),
    "parking": ("id", "seq", "timestamp", "plazas", "tipo", "lon", "lat"),
}


def _feed_stream(spark: SparkSession, data_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    folder, glob = table_location(spark, table_path(data_dir, FEED_TABLES[feed]))
    return message_stream(spark, folder, glob, max_files)


def _stored_schema(spark, data_dir, feed):
    spec = FEEDS[feed]
    return accepted(spec.parse(read_messages(spark, data_dir, feed)), spec.record_columns).schema


def run_feed(spark: SparkSession, data_dir: str, feed: str, tap: bool = False) -> DataFrame:
    """Normalise one feed's message stream into a stored table and quarantine; return the stored rows."""
    root = run_folder(spark, f"stream-{feed}")
    spec = FEEDS[feed]
    q = sfeeds.start_feed_stream(
        _feed_stream(spark, data_dir, feed), spec, os.path.join(root, "tables"), os.path.join(root, "checkpoint"), tap=tap
    )
    q.awaitTermination()
    path = sfeeds.stored_path(os.path.join(root, "tables"), spec.name)
    return read_or_empty(spark, path, _stored_schema(spark, data_dir, feed)).select(*spec.record_columns)


def stream_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station normaliser run continuously: stored table plus quarantine, exactly once."""
    return run_feed(spark, data_dir, "stations")


def stream_counter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter normaliser run continuously: stored table plus quarantine, exactly once."""
    return run_feed(spark, data_dir, "counters")


def stream_parking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking normaliser run continuously: stored table plus quarantine, exactly once."""
    return run_feed(spark, data_dir, "parking")


def stream_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic normaliser run continuously: stored table plus quarantine, exactly once."""
    return run_feed(spark, data_dir, "traffic")


def stream_station_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised station stream written to the stored table and to a readable log tap."""
    return run_feed(spark, data_dir, "stations", tap=True)


def stream_rate_limited_ingest(spark: SparkSession, data_dir: str, rows_per_batch: int = catalog.RATE_LIMIT_ROWS) -> DataFrame:
    """Station stream with at most ``rows_per_batch`` messages per micro-batch.

    Messages are spooled into files of ``rows_per_batch`` rows (fewer in the last). A backlog of several
    files is dealt to up to ``LANES`` streams side by side, each with its own checkpoint, which take one file
    per trigger and append to the same table; the stored result equals the unbounded run.
    """
    root = run_folder(spark, "stream-rate-limited")
    tables, spec = os.path.join(root, "tables"), FEEDS["stations"]
    folders = land_messages(read_messages(spark, data_dir, "stations"), os.path.join(root, "landing"), rows_per_batch, LANES)
    streams = []
    try:
        for i, folder in enumerate(folders):
            messages = message_stream(spark, folder, max_files_per_trigger=1)
            checkpoint = os.path.join(root, "checkpoints", str(i))
            streams.append(sfeeds.start_feed_stream(messages, spec, tables, checkpoint, lane=(i, len(folders))))
        for q in streams:
            q.awaitTermination()
    finally:
        for q in streams:
            q.stop()
    path = sfeeds.stored_path(tables, spec.name)
    return read_or_empty(spark, path, _stored_schema(spark, data_dir, "stations")).select(*spec.record_columns)


def stream_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four feed streams side by side, each with its own checkpoint; every message accounted for.

    Returns ``feed, seq, stored``: true for stored records, false for quarantined messages.
    A feed that fails is logged and keeps what it had stored; it resumes from its own checkpoint.
    """
    root = run_folder(spark, "stream-all")
    queries = {}
    for feed, spec in FEEDS.items():
        queries[feed] = sfeeds.start_feed_stream(
            _feed_stream(spark, data_dir, feed),
            spec,
            os.path.join(root, "tables"),
            os.path.join(root, "checkpoints", feed),
            name=f"cityflow_{feed}_{os.path.basename(root).replace('-', '_')}",
        )
    for feed, q in queries.items():
        try:
            q.awaitTermination()
        except StreamingQueryException as e:
            log.error("The %s feed failed; the others go on: %s", feed, e)
    out = None
    for feed, spec in FEEDS.items():
        tables = os.path.join(root, "tables")
        stored = read_or_empty(spark, sfeeds.stored_path(tables, spec.name), "seq bigint").select(
            F.lit(feed).alias("feed"), "seq", F.lit(True).alias("stored")
        )
        quarantined = read_or_empty(spark, sfeeds.quarantine_path(tables, spec.name), "seq bigint").select(
            F.lit(feed).alias("feed"), "seq", F.lit(False).alias("stored")
        )
        part = stored.unionByName(quarantined)
        out = part if out is None else out.unionByName(part)
    return out


def run_latest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Keep a latest-state table for one feed up to date from its stream; return the newest version."""
    root = run_folder(spark, f"stream-latest-{feed}")
    table = os.path.join(root, "latest")
    q = slatest.start_latest_stream(_feed_stream(spark, data_dir, feed), FEEDS[feed], table, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    spec = FEEDS[feed]
    empty = slatest.LATEST[feed](accepted(spec.parse(read_messages(spark, data_dir, feed)), spec.stored_columns)).schema
    return slatest.read_latest(spark, table, empty).select(*STREAM_LATEST_COLUMNS[feed])


def stream_latest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every station, kept up to date from the message stream."""
    return run_latest(spark, data_dir, "stations")


def stream_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every station, kept in hashed buckets of which each micro-batch writes only those that changed."""
    root = run_folder(spark, "stream-station-changes")
    table, spec = os.path.join(root, "latest"), FEEDS["stations"]
    stream = _feed_stream(spark, data_dir, "stations")
    schanges.start_changes_stream(stream, spec, table, os.path.join(root, "checkpoint"), "id").awaitTermination()
    state = slatest.LATEST["stations"](accepted(spec.parse(read_messages(spark, data_dir, "stations")), spec.stored_columns))
    return schanges.read_changes(spark, table, state.schema).select(*STREAM_LATEST_COLUMNS["stations"])


def stream_latest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every road segment, kept up to date from the message stream."""
    return run_latest(spark, data_dir, "traffic")


def stream_latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reading of every bicycle counter, kept up to date from the message stream."""
    return run_latest(spark, data_dir, "counters")


def stream_latest_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every parking spot, kept up to date from the message stream."""
    return run_latest(spark, data_dir, "parking")


def stream_snapshot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots split continuously into published station messages."""
    root = run_folder(spark, "stream-snapshots")
    q = ssnap.start_snapshot_split(
        snapshot_stream(spark, *table_location(spark, table_path(data_dir, "station_snapshots"))),
        os.path.join(root, "out"),
        os.path.join(root, "checkpoint"),
    )
    q.awaitTermination()
    return ssnap.read_split(spark, os.path.join(root, "out"))


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One refresh of the dashboard from the stored feed tables: the published panel set.

    Starts the timer-driven refresh on the lasting feed tables at ``as_of`` (the
    newest ingest time by default), and stops it once the panels and the map are
    published. Returns ``as_of`` and the panel columns.
    """
    root = run_folder(spark, "dashboard-refresh")
    now = as_of or catalog.latest_ingest_instant(spark, data_dir, *FEEDS) or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def load() -> dict[str, DataFrame]:
        return {feed: catalog.records(spark, data_dir, feed) for feed in FEEDS}

    return refresh_once(spark, load, os.path.join(root, "published"), os.path.join(root, "checkpoint"), now)


def map_refresh_history(spark: SparkSession, data_dir: str, hours: float | None = None, step_seconds: int = 180) -> DataFrame:
    """The dashboard map at every 180 s refresh since the first ingest, or over the last ``hours``: each entity state with the refreshes that show it."""
    spans = [s for s in (ingest_span(spark, data_dir, f) for f in FEEDS) if s]
    first, t1 = (min(lo for lo, _ in spans), max(hi for _, hi in spans)) if spans else (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),) * 2
    t0 = first if hours is None else t1 - dt.timedelta(hours=hours)
    span = catalog.MAP_RANGE
    reach = catalog.Span(months=span.months, seconds=(t1 - t0).total_seconds())
    tables = {f: catalog.records(spark, data_dir, f, t1, reach) for f in FEEDS}
    return dash.map_history(tables["stations"], tables["traffic"], tables["counters"], tables["parking"], t0, t1, step_seconds, span)
