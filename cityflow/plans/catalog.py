"""Every job as a function of ``(spark, data_dir)`` with the dashboard's own parameters.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``
(``station_messages``, ``counter_messages``, ``parking_messages``,
``traffic_messages``, ``station_snapshots``, ``poll_targets``). Each job reads
only the tables it needs; all of them take optional parameters with the
saved dashboard's values as defaults:

* ``as_of`` defaults to the newest ingest time (cut to seconds) in the tables
  the job reads: the dashboard's "now" replayed at the end of the data.
* ranges: gauges 5 minutes, percentage panels and top-5 tables 7 minutes,
  map layers 7 calendar months, the earlier dashboard 9 minutes.
* replays step every 300 s (the dashboard refresh) over the whole data span.

Jobs that write (stored tables, quarantine, documents, checkpoints) write a
fresh run folder under the session's work root (see :mod:`cityflow.session`)
and return the stored result read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.time import Span, epoch_micros, minutes, months, to_datetime
from cityflow.operators import aggregates as agg
from cityflow.operators import documents as docs
from cityflow.operators import layers
from cityflow.operators import replay
from cityflow.operators.normalise import FeedSpec, accepted, both_outputs, rejected
from cityflow.plans import backfill as bf
from cityflow.plans import dashboard as dash
from cityflow.plans.feeds import ALL_SPECS, FEEDS
from cityflow.plans.store import stored_records as records
from cityflow.session import run_folder
from cityflow.sources import inference, snapshots
from cityflow.sources.messages import (
    FEED_TABLES,
    from_micros,
    ingest_span,
    latest_ingest_instant,
    read_messages,
    read_table,
)
from cityflow.sources.tables import read_or_empty, read_pattern

GAUGE_RANGE = minutes(5)
PANEL_RANGE = minutes(7)
MAP_RANGE = months(7)
FIRST_DASHBOARD_RANGE = minutes(9)
REFRESH_SECONDS = 300
# Default viewport: the saved map's centre (-0.32358, 39.47452) +/- 0.1 deg lon, +/- 0.05 deg lat.
VIEWPORT = (-0.42358, -0.22358, 39.42452, 39.52452)
# Default area filter: the part of the city that the saved map shows, as minimum and maximum longitude, then latitude.
AREA = (-0.44458, -0.20258, 39.42956, 39.51945)
RATE_LIMIT_ROWS = 10_000


# ---------------------------------------------------------------------------
# helpers
# ---------------------------------------------------------------------------


def _as_of(spark: SparkSession, data_dir: str, as_of, *feeds: str) -> dt.datetime:
    if as_of is not None:
        return to_datetime(as_of)
    found = latest_ingest_instant(spark, data_dir, *feeds)
    return found or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _window(spark, data_dir, feed, as_of, span) -> DataFrame:
    return agg.in_window(records(spark, data_dir, feed, as_of, span), as_of, span)


# ---------------------------------------------------------------------------
# normalisers and quarantine
# ---------------------------------------------------------------------------


def _normalise_job(spark: SparkSession, data_dir: str, spec: FeedSpec, feed: str) -> DataFrame:
    root = run_folder(spark, f"normalise-{spec.name}")
    msgs = read_messages(spark, data_dir, feed)
    bf.store_feed(spec, msgs, root, mode="append")
    schema = accepted(spec.parse(msgs), spec.record_columns).schema
    return read_or_empty(spark, bf.stored_path(root, spec.name), schema).select(*spec.record_columns)


def normalise_stations_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records stamped with ingest time; stored by date, rejects quarantined."""
    return _normalise_job(spark, data_dir, ALL_SPECS["stations"], "stations")


def normalise_stations_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records stamped with the source's reading time; stored by date, rejects quarantined."""
    return _normalise_job(spark, data_dir, ALL_SPECS["stations_source_time"], "stations")


def normalise_bike_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter records: blank counts 0, integers validated, UTM reprojected, ingest-stamped."""
    return _normalise_job(spark, data_dir, FEEDS["counters"], "counters")


def normalise_bike_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking records: point features flattened, spaces validated, UTM reprojected."""
    return _normalise_job(spark, data_dir, FEEDS["parking"], "parking")


def normalise_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic records: blank ids/states 0, polylines parsed and reprojected per vertex."""
    return _normalise_job(spark, data_dir, FEEDS["traffic"], "traffic")


def _rejects(spark, data_dir, feed) -> DataFrame:
    return rejected(FEEDS[feed].parse(read_messages(spark, data_dir, feed)))


def station_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages the normaliser cannot store, with the first failed rule."""
    return _rejects(spark, data_dir, "stations")


def counter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter messages the normaliser rejects, with the first failed rule."""
    return _rejects(spark, data_dir, "counters")


def parking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking messages the normaliser rejects (a blank ``plazas`` included), with the first failed rule."""
    return _rejects(spark, data_dir, "parking")


def traffic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic messages the normaliser rejects, with the first failed rule."""
    return _rejects(spark, data_dir, "traffic")


def backfill_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds into stored date-partitioned tables; rows stored/rejected per feed and day."""
    return bf.backfill(spark, data_dir, run_folder(spark, "backfill"))


def station_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored station tables (``stations*``: ingest-time and source-time) read as one, matched by column name."""
    root = run_folder(spark, "station-index")
    msgs = read_messages(spark, data_dir, "stations")
    bf.store_feed(ALL_SPECS["stations"], msgs, root)
    bf.store_feed(ALL_SPECS["stations_source_time"], msgs, root)
    spec = ALL_SPECS["stations"]
    schema = accepted(spec.parse(msgs), spec.record_columns).schema
    return read_pattern(spark, root, "stations*", schema).select(*spec.record_columns)


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field types inferred from each feed's messages, with declared overrides."""
    out = None
    for feed in FEED_TABLES:
        part = inference.infer_fields(read_messages(spark, data_dir, feed), feed)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# snapshots
# ---------------------------------------------------------------------------


def split_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per station element of each successful snapshot; published with numbers."""
    snaps = read_table(spark, data_dir, "station_snapshots")
    root = run_folder(spark, "split-snapshots")
    split = snapshots.split_snapshots(snaps)
    published = os.path.join(root, "messages")
    snapshots.as_messages(split).write.parquet(published)
    snapshots.unsplittable_snapshots(snaps).write.parquet(os.path.join(root, "quarantine"))
    return read_or_empty(spark, published, "snapshot_id bigint, pos int, seq bigint, ingest_ts timestamp, value string").select(
        "snapshot_id", "pos", F.col("ingest_ts").alias("fetched_at"), "value"
    )


def store_snapshots(spark: SparkSession, snaps: DataFrame, root: str) -> DataFrame:
    """Split snapshots, store their accepted station records under ``root`` and return them.

    Rejected elements and unsplittable 2xx snapshots are quarantined there, too.
    """
    spec = ALL_SPECS["stations"]
    # The element's own place serves as its message number, so that ids of any size come back unchanged.
    elements = snapshots.split_snapshots(snaps).where("value != ''")
    parsed = spec.parse(elements.select(F.struct("snapshot_id", "pos").alias("seq"), F.col("fetched_at").alias("ingest_ts"), "value"))
    both = both_outputs(parsed, spec).select(F.col("seq.snapshot_id").alias("snapshot_id"), F.col("seq.pos").alias("pos"), "*")
    bf.write_partitioned(both, os.path.join(root, "stations"), ("kind", "date"))
    snapshots.unsplittable_snapshots(snaps).write.parquet(os.path.join(root, "snapshot_quarantine"))
    fields = [c for c in spec.record_columns if c != "seq"]
    return read_or_empty(spark, bf.stored_path(root, "stations"), both.drop("kind", "date").schema).select("snapshot_id", "pos", *fields)


def ingest_snapshots_to_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots straight to stored station records: split and normalise in one job.

    Elements are normalised like station messages with ``fetched_at`` as the
    ingest time and are identified by ``snapshot_id, pos``.
    """
    return store_snapshots(spark, read_table(spark, data_dir, "station_snapshots"), run_folder(spark, "ingest-snapshots"))


def ingest_recorded_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poller run on recorded answers, and the station records stored from what it lands, one row per exchange."""
    root = run_folder(spark, "recorded-polls")
    polled = os.path.join(root, "polls")
    snapshots.poll_recorded(read_table(spark, data_dir, "http_exchanges"), read_table(spark, data_dir, "poll_targets")).write.parquet(polled)
    polls = spark.read.parquet(polled)
    landed = os.path.join(root, "snapshots")
    polls.where("outcome = 'landed'").select(
        F.col("exchange_id").alias("snapshot_id"), "target_id", "url", "fetched_at", "status", "body"
    ).write.parquet(landed)
    stored = store_snapshots(spark, spark.read.parquet(landed), root).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n"))
    counts = F.when(F.col("outcome") == "landed", F.coalesce("n", F.lit(0)).cast("bigint"))
    return polls.join(stored, F.col("exchange_id") == F.col("snapshot_id"), "left").select(
        "exchange_id", "outcome", "status", "fetched_at", "body", counts.alias("stored")
    )


def fetch_station_snapshots(spark: SparkSession, data_dir: str, at: dt.datetime | None = None, network: str = "city") -> DataFrame:
    """Poll every enabled target once (the polls due at ``at``) and land the responses."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    polls = snapshots.due_polls(read_table(spark, data_dir, "poll_targets"), at, at, network)
    responses = snapshots.land_snapshots(snapshots.fetch_polls(polls))
    landed = os.path.join(run_folder(spark, "fetch-snapshots"), "snapshots")
    responses.write.parquet(landed)
    return spark.read.schema(responses.schema).parquet(landed)


# ---------------------------------------------------------------------------
# station panels
# ---------------------------------------------------------------------------


def total_empty_slots(spark: SparkSession, data_dir: str, as_of=None, span: Span = GAUGE_RANGE) -> DataFrame:
    """Empty docks summed over every station reading in the gauge's trailing range (5 minutes)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return agg.total(records(spark, data_dir, "stations", as_of, span), "empty_slots", as_of, span)


def total_free_bikes(spark: SparkSession, data_dir: str, as_of=None, span: Span = GAUGE_RANGE) -> DataFrame:
    """Free bikes summed over every station reading in the gauge's trailing range (5 minutes)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return agg.total(records(spark, data_dir, "stations", as_of, span), "free_bikes", as_of, span)


def avg_empty_slots(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """Mean empty docks per reading over 7 minutes, with the panel's percentage value (mean / 100)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return agg.mean_with_percent(records(spark, data_dir, "stations", as_of, span), "empty_slots", as_of, span)


def avg_free_bikes(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """Mean free bikes per reading over 7 minutes, with the panel's percentage value (mean / 100)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return agg.mean_with_percent(records(spark, data_dir, "stations", as_of, span), "free_bikes", as_of, span)


def empty_slots_gauge(spark: SparkSession, data_dir: str, as_of=None, span: Span = GAUGE_RANGE) -> DataFrame:
    """Empty-docks gauge: 5-minute total, band and colour (red below 1000, yellow below 2000, green)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    st = records(spark, data_dir, "stations", as_of, span)
    return agg.gauge(st, "empty_slots", as_of, span, agg.EMPTY_SLOTS_STOPS, agg.EMPTY_SLOTS_COLORS)


def free_bikes_gauge(spark: SparkSession, data_dir: str, as_of=None, span: Span = GAUGE_RANGE) -> DataFrame:
    """Free-bikes gauge: 5-minute total, band and inverted colour (green below 2000, yellow below 6000, red)."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    st = records(spark, data_dir, "stations", as_of, span)
    return agg.gauge(st, "free_bikes", as_of, span, agg.FREE_BIKES_STOPS, agg.FREE_BIKES_COLORS)


def sum_by_name(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """Empty docks and free bikes summed per exact station name over 7 minutes."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return agg.sum_by_name(records(spark, data_dir, "stations", as_of, span), as_of, span)


def top_empty_slots(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """The five station names with the most empty docks summed over 7 minutes."""
    return agg.top_names(sum_by_name(spark, data_dir, as_of, span), "empty_slots")


def top_free_bikes(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """The dashboard's headline question: five station names with the most free bikes lately."""
    return agg.top_names(sum_by_name(spark, data_dir, as_of, span), "free_bikes")


def current_station_totals(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """Network totals counting each station once, from its newest reading in range."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    newest = layers.latest_stations(_window(spark, data_dir, "stations", as_of, span))
    return newest.agg(
        F.count("*").alias("stations"),
        agg.zero_if_null(F.sum("empty_slots")).alias("empty_slots"),
        agg.zero_if_null(F.sum("free_bikes")).alias("free_bikes"),
    )


def current_top_free_bikes(spark: SparkSession, data_dir: str, as_of=None, span: Span = PANEL_RANGE) -> DataFrame:
    """Top five names by free bikes, each station counted once from its newest reading."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    newest = layers.latest_stations(_window(spark, data_dir, "stations", as_of, span))
    sums = newest.where(F.col("name").isNotNull()).groupBy("name").agg(agg.zero_if_null(F.sum("free_bikes")).alias("free_bikes"))
    return agg.top_names(sums, "free_bikes")


def dashboard_panels(spark: SparkSession, data_dir: str, as_of=None, map_folder: str | None = None) -> DataFrame:
    """Every non-map panel of the current dashboard at one ``as_of``.

    The map is evaluated at the same ``as_of`` and written to ``map_folder``
    (a new run folder by default).
    """
    as_of = _as_of(spark, data_dir, as_of, "stations")
    feeds = ("stations", "traffic", "counters", "parking")
    features = dash.map_overlay(*(records(spark, data_dir, f, as_of, MAP_RANGE) for f in feeds), as_of, MAP_RANGE)
    features.write.parquet(map_folder or os.path.join(run_folder(spark, "dashboard-map"), "map"))
    return dash.panels(records(spark, data_dir, "stations", as_of, PANEL_RANGE), as_of, dash.CURRENT)


def first_dashboard_panels(spark: SparkSession, data_dir: str, as_of=None, span: Span = FIRST_DASHBOARD_RANGE) -> DataFrame:
    """The earlier dashboard: one 9-minute range for every panel; the history map evaluated alongside."""
    as_of = _as_of(spark, data_dir, as_of, "stations", "traffic")
    result = dash.evaluate_first(
        records(spark, data_dir, "stations", as_of, span), records(spark, data_dir, "traffic", as_of, span), as_of, span
    )
    root = run_folder(spark, "first-dashboard-map")
    for name, df in result.maps.items():
        df.write.parquet(os.path.join(root, name))
    return result.panels


def _replay_records(spark, data_dir, t0, t1, bounded: bool) -> DataFrame:
    """Station records a replay needs: the whole table for the default (whole-span) period, else a bounded scan."""
    if not bounded:
        return records(spark, data_dir, "stations")
    return records(spark, data_dir, "stations", t1, Span(seconds=(t1 - t0).total_seconds() + PANEL_RANGE.seconds))


def _replay_period(spark, data_dir, t0, t1, step_seconds) -> tuple[dt.datetime, dt.datetime]:
    if t0 is None or t1 is None:
        span = ingest_span(spark, data_dir, "stations")
        lo, hi = span if span else (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),) * 2
        step = int(step_seconds * 1_000_000)
        t0 = t0 or from_micros(epoch_micros(lo) // step * step)
        t1 = t1 or hi
    return to_datetime(t0), to_datetime(t1)


def gauge_history(spark: SparkSession, data_dir: str, t0=None, t1=None, step_seconds: float = REFRESH_SECONDS) -> DataFrame:
    """Gauge totals (5 min) and means (7 min) at every refresh instant of the period."""
    bounded = t0 is not None and t1 is not None
    t0, t1 = _replay_period(spark, data_dir, t0, t1, step_seconds)
    st = _replay_records(spark, data_dir, t0, t1, bounded)
    return replay.gauge_history(spark, st, t0, t1, step_seconds, GAUGE_RANGE, PANEL_RANGE)


def top_free_bikes_history(spark: SparkSession, data_dir: str, t0=None, t1=None, step_seconds: float = REFRESH_SECONDS) -> DataFrame:
    """The top-5 free-bikes table at every refresh instant of the period."""
    bounded = t0 is not None and t1 is not None
    t0, t1 = _replay_period(spark, data_dir, t0, t1, step_seconds)
    st = _replay_records(spark, data_dir, t0, t1, bounded)
    return replay.top_history(st, t0, t1, "free_bikes", step_seconds, PANEL_RANGE)


# ---------------------------------------------------------------------------
# map layers
# ---------------------------------------------------------------------------


def latest_stations(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Map layer 'Bike Status': newest reading per station in range."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return layers.latest_stations(_window(spark, data_dir, "stations", as_of, span))


def latest_traffic(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Map layer 'Traffic Status': newest state per road segment in range."""
    as_of = _as_of(spark, data_dir, as_of, "traffic")
    return layers.latest_traffic(_window(spark, data_dir, "traffic", as_of, span))


def latest_counters(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Map layer 'Bike Traffic Intensity': newest reading per counter in range."""
    as_of = _as_of(spark, data_dir, as_of, "counters")
    return layers.latest_counters(_window(spark, data_dir, "counters", as_of, span))


def latest_parking(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Map layer 'Public Bike Parking': newest record per parking spot in range."""
    as_of = _as_of(spark, data_dir, as_of, "parking")
    return layers.latest_parking(_window(spark, data_dir, "parking", as_of, span))


def traffic_state_layer(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Road segments coloured by congestion: 0 green, any congestion red."""
    return layers.traffic_state_layer(latest_traffic(spark, data_dir, as_of, span))


def station_ramp_layer(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Stations on the green-to-red ramp by free bikes, relative to the layer's range."""
    return layers.station_ramp_layer(latest_stations(spark, data_dir, as_of, span))


def counter_ramp_layer(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE) -> DataFrame:
    """Counters on the blue ramp by cyclist count, relative to the layer's range."""
    return layers.counter_ramp_layer(latest_counters(spark, data_dir, as_of, span))


def stations_in_viewport(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE, box=VIEWPORT) -> DataFrame:
    """The station layer filtered to a map box (latest first, then filtered)."""
    return layers.in_viewport(latest_stations(spark, data_dir, as_of, span), *box)


def history_layer_stations(spark: SparkSession, data_dir: str, as_of=None, span: Span = FIRST_DASHBOARD_RANGE) -> DataFrame:
    """The earlier map's station layer: every reading in range."""
    as_of = _as_of(spark, data_dir, as_of, "stations")
    return dash.history_stations(records(spark, data_dir, "stations", as_of, span), as_of, span)


def history_layer_traffic(spark: SparkSession, data_dir: str, as_of=None, span: Span = FIRST_DASHBOARD_RANGE) -> DataFrame:
    """The earlier map's traffic layer: every segment record in range."""
    as_of = _as_of(spark, data_dir, as_of, "traffic")
    return dash.history_traffic(records(spark, data_dir, "traffic", as_of, span), as_of, span)


def map_overlay(spark: SparkSession, data_dir: str, as_of=None, span: Span = MAP_RANGE, show_hidden: bool = False) -> DataFrame:
    """The dashboard map: visible layers stacked as one feature table."""
    as_of = _as_of(spark, data_dir, as_of, "stations", "traffic", "counters", "parking")
    return dash.map_overlay(
        records(spark, data_dir, "stations", as_of, span),
        records(spark, data_dir, "traffic", as_of, span),
        records(spark, data_dir, "counters", as_of, span),
        records(spark, data_dir, "parking", as_of, span),
        as_of,
        span,
        show_hidden,
    )


def filtered_dashboard(spark: SparkSession, data_dir: str, as_of=None, box=AREA) -> DataFrame:
    """The whole dashboard with one map-area filter: panels and layers count only records inside the area.

    ``as_of`` defaults to the newest stored time stamp of any feed.
    """
    if as_of is None:
        newest = [records(spark, data_dir, f).agg(F.max(F.unix_micros("timestamp"))).first()[0] for f in FEEDS]
        as_of = from_micros(max((t for t in newest if t is not None), default=0))
    as_of = to_datetime(as_of)
    return dash.dashboard_in_area({f: records(spark, data_dir, f, as_of, MAP_RANGE) for f in FEEDS}, as_of, box)


# ---------------------------------------------------------------------------
# exports
# ---------------------------------------------------------------------------

_DOCUMENTS = {
    "stations": docs.station_documents,
    "counters": docs.counter_documents,
    "parking": docs.parking_documents,
    "traffic": docs.traffic_documents,
}


def _export(spark, data_dir, feed) -> DataFrame:
    out = _DOCUMENTS[feed](records(spark, data_dir, feed))
    docs.write_documents(out, os.path.join(run_folder(spark, f"export-{feed}"), "documents"))
    return out


def export_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored station records as JSON lines in the index's shape ('lat,lon' location, +01:00 stamps)."""
    return _export(spark, data_dir, "stations")


def export_counter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counter records as JSON lines in the index's shape ([lon, lat] location)."""
    return _export(spark, data_dir, "counters")


def export_parking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored parking records as JSON lines in the index's shape ([lon, lat] location)."""
    return _export(spark, data_dir, "parking")


def export_traffic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored traffic records as JSON lines in the index's shape (lower-case linestring)."""
    return _export(spark, data_dir, "traffic")


def parse_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported point locations (either encoding) read back as ``lon``/``lat``."""
    out = None
    for feed in ("stations", "counters", "parking"):
        part = docs.geo_points(_DOCUMENTS[feed](records(spark, data_dir, feed)), feed)
        out = part if out is None else out.unionByName(part)
    return out
