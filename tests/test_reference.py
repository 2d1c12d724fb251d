"""Every catalogue job against its DuckDB reference SQL, on the dirty tables and at scale 0.01."""

from __future__ import annotations

import pytest

from cityflow.plans import catalog, stream_catalog
from cityflow.plans import reference_sql as q
from tests.comparison import diff, duck_connection, duck_rows, spark_rows
from tests.conftest import data_dir

REFERENCE = {
    "ingest_snapshots_to_stations": q.INGEST_SNAPSHOTS_TO_STATIONS_SQL,
    "current_station_totals": q.CURRENT_STATION_TOTALS_SQL,
    "current_top_free_bikes": q.CURRENT_TOP_FREE_BIKES_SQL,
    "stations_in_viewport": q.STATIONS_IN_VIEWPORT_SQL,
    "first_dashboard_panels": q.FIRST_DASHBOARD_PANELS_SQL,
    "gauge_history": q.GAUGE_HISTORY_SQL,
    "top_free_bikes_history": q.TOP_FREE_BIKES_HISTORY_SQL,
    "normalise_stations_source_time": q.NORMALISE_STATIONS_SOURCE_TIME_SQL,
    "normalise_stations_ingest_time": q.NORMALISE_STATIONS_INGEST_TIME_SQL,
    "normalise_bike_counters": q.NORMALISE_BIKE_COUNTERS_SQL,
    "normalise_bike_parking": q.NORMALISE_BIKE_PARKING_SQL,
    "normalise_traffic_segments": q.NORMALISE_TRAFFIC_SEGMENTS_SQL,
    "backfill_feed_tables": q.BACKFILL_FEED_TABLES_SQL,
    "station_index_scan": q.STATION_INDEX_SCAN_SQL,
    "latest_stations": q.LATEST_STATIONS_SQL,
    "latest_traffic": q.LATEST_TRAFFIC_SQL,
    "latest_counters": q.LATEST_COUNTERS_SQL,
    "latest_parking": q.LATEST_PARKING_SQL,
    "traffic_state_layer": q.TRAFFIC_STATE_LAYER_SQL,
    "station_ramp_layer": q.STATION_RAMP_LAYER_SQL,
    "counter_ramp_layer": q.COUNTER_RAMP_LAYER_SQL,
    "history_layer_stations": q.HISTORY_LAYER_STATIONS_SQL,
    "history_layer_traffic": q.HISTORY_LAYER_TRAFFIC_SQL,
    "map_overlay": q.MAP_OVERLAY_SQL,
    "total_empty_slots": q.TOTAL_EMPTY_SLOTS_SQL,
    "total_free_bikes": q.TOTAL_FREE_BIKES_SQL,
    "avg_empty_slots": q.AVG_EMPTY_SLOTS_SQL,
    "avg_free_bikes": q.AVG_FREE_BIKES_SQL,
    "empty_slots_gauge": q.EMPTY_SLOTS_GAUGE_SQL,
    "free_bikes_gauge": q.FREE_BIKES_GAUGE_SQL,
    "sum_by_name": q.SUM_BY_NAME_SQL,
    "top_empty_slots": q.TOP_EMPTY_SLOTS_SQL,
    "top_free_bikes": q.TOP_FREE_BIKES_SQL,
    "dashboard_panels": q.DASHBOARD_PANELS_SQL,
    "station_rejects": q.STATION_REJECTS_SQL,
    "counter_rejects": q.COUNTER_REJECTS_SQL,
    "parking_rejects": q.PARKING_REJECTS_SQL,
    "traffic_rejects": q.TRAFFIC_REJECTS_SQL,
    "parse_geo_points": q.PARSE_GEO_POINTS_SQL,
    "stream_station_feed": q.NORMALISE_STATIONS_INGEST_TIME_SQL,
    "stream_traffic_feed": q.NORMALISE_TRAFFIC_SEGMENTS_SQL,
    "stream_all_feeds": q.STREAM_ALL_FEEDS_SQL,
    "stream_latest_parking": q.STREAM_LATEST_PARKING_SQL,
    "stream_latest_counters": q.STREAM_LATEST_COUNTERS_SQL,
    "stream_station_changes": q.STREAM_LATEST_STATIONS_SQL,
}

# Jobs also checked at scale 0.01, where the data has more entities per range.
AT_SF001 = (
    "normalise_stations_ingest_time", "normalise_bike_counters", "normalise_bike_parking", "normalise_traffic_segments",
    "station_rejects", "map_overlay", "gauge_history", "top_free_bikes_history", "dashboard_panels",
)


def _job(name):
    return getattr(catalog, name, None) or getattr(stream_catalog, name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_on_dirty_tables(spark, name):
    d = data_dir("odd")
    result = diff(spark_rows(_job(name)(spark, d)), duck_rows(duck_connection(d), REFERENCE[name]))
    assert result is None, result


@pytest.mark.parametrize("name", AT_SF001)
def test_matches_reference_at_sf001(spark, name):
    d = data_dir("sf0.01")
    result = diff(spark_rows(_job(name)(spark, d)), duck_rows(duck_connection(d), REFERENCE[name]))
    assert result is None, result
