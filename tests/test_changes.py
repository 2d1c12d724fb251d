"""Bucketed latest state: equals batch over several runs, and writes only buckets with changes."""

from __future__ import annotations

import os

from cityflow.operators.layers import latest_stations
from cityflow.operators.normalise import accepted
from cityflow.operators.stations import STATIONS
from cityflow.streaming.changes import merge_changes, read_changes, start_changes_stream
from cityflow.streaming.sources import land_messages, message_stream
from tests.conftest import data_dir


def _state(spark, *rows):
    return spark.createDataFrame(rows, "id long, at string, seq long, bikes long").selectExpr("id", "timestamp(at) timestamp", "seq", "bikes")


def _bikes(spark, table):
    return {r["id"]: r["bikes"] for r in read_changes(spark, table, _state(spark).schema).collect()}


def test_only_buckets_with_news_are_written_and_replays_change_nothing(spark, scratch):
    table = os.path.join(scratch, "latest")
    assert _bikes(spark, table) == {}
    noon, later = "2026-03-01 12:00:00", "2026-03-01 12:05:00"
    first = _state(spark, *[(i, noon, i, 5) for i in range(40)])
    assert len(merge_changes(first, table, "id", 0, 8)) == 8
    # One newer record, one that is known, and one that comes late.
    second = _state(spark, (3, later, 50, 9), (4, noon, 4, 5), (5, "2026-03-01 11:00:00", 51, 1))
    for _ in range(2):
        assert len(merge_changes(second, table, "id", 1, 8)) == 1
        assert _bikes(spark, table) == {i: 9 if i == 3 else 5 for i in range(40)}
    assert merge_changes(second, table, "id", 2, 8) == []


def test_stream_equals_batch_across_a_restart(spark, scratch):
    msgs = spark.read.parquet(f"{data_dir('odd')}/station_messages.parquet")
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "latest", "checkpoint"))
    want = latest_stations(accepted(STATIONS.parse(msgs), STATIONS.stored_columns))
    land_messages(msgs.where("seq % 3 = 0"), landing, 500)
    for more in (msgs.where("seq % 3 != 0 or seq is null"), None):
        start_changes_stream(message_stream(spark, landing, max_files_per_trigger=2), STATIONS, table, checkpoint, "id", buckets=4).awaitTermination()
        if more is not None:
            more.write.mode("append").parquet(landing)
    got = read_changes(spark, table, want.schema)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
