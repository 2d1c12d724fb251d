"""Physical plans: normalisers stay narrow and JVM-side, time bounds reach the scan, no cross products."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest

from cityflow.functions.time import minutes, months
from cityflow.operators import aggregates as agg
from cityflow.operators import layers, replay
from cityflow.plans import catalog
from cityflow.plans.feeds import FEEDS
from cityflow.sources.messages import FEED_TABLES, read_feed_window
from cityflow.operators.normalise import accepted
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("feed", ["stations", "counters", "parking", "traffic"])
def test_normaliser_is_one_narrow_jvm_stage(spark, feed):
    spec = FEEDS[feed]
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/{FEED_TABLES[feed]}.parquet")
    text = plan(accepted(spec.parse(raw), spec.stored_columns))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "ReadSchema: struct<seq:bigint,ingest_ts:timestamp,value:string>" in text
    assert text.count("JsonToStructs") + text.count("from_json") >= 1


def test_filter_on_reason_does_not_repeat_the_parse(spark):
    """Filtering accepted rows keeps one JSON parse per message (no parse inlined into the filter)."""
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/station_messages.parquet")
    text = plan(accepted(FEEDS["stations"].parse(raw), FEEDS["stations"].stored_columns))
    filters = [line for line in text.splitlines() if line.startswith("Condition") or "Filter" in line]
    assert not any("from_json" in line for line in filters)


def test_time_window_is_pushed_to_the_scan(spark):
    df = read_feed_window(spark, data_dir("sf0.01"), "stations", AS_OF, minutes(7))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(ingest_ts), GreaterThanOrEqual(ingest_ts," in text
    assert "LessThan(ingest_ts," in text


def test_panels_and_layers_read_the_dates_they_need_from_stored_tables(spark):
    d = data_dir("sf0.01")
    for df in (catalog.top_free_bikes(spark, d, AS_OF), catalog.latest_stations(spark, d, AS_OF), catalog.gauge_history(spark, d, AS_OF, AS_OF)):
        text = plan(df)
        filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
        assert filters and all("(date#" in line for line in filters)
        assert "from_json" not in text


def test_aggregates_combine_before_the_shuffle(spark):
    recs = catalog.records(spark, data_dir("sf0.01"), "stations")
    for df in (layers.latest_stations(recs), agg.sum_by_name(recs, AS_OF, minutes(7))):
        text = plan(df)
        assert text.count("Aggregate") >= 2 and "partial_" in text
    assert "TakeOrderedAndProject" in plan(agg.top_names(agg.sum_by_name(recs, AS_OF, minutes(7)), "free_bikes"))


def test_no_cross_products(spark):
    d = data_dir("sf0.01")
    recs = catalog.records(spark, d, "stations")
    t0 = AS_OF - dt.timedelta(days=1)
    frames = [
        replay.gauge_history(spark, recs, t0, AS_OF),
        replay.top_history(recs, t0, AS_OF),
        layers.station_ramp_layer(layers.latest_stations(agg.in_window(recs, AS_OF, months(7)))),
        catalog.map_overlay(spark, d),
    ]
    for df in frames:
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
