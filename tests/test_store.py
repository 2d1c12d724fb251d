"""The lasting feed tables: up to date with the messages, and no message stored twice."""

from __future__ import annotations

import datetime as dt
import os

from cityflow.operators.normalise import accepted
from cityflow.plans.feeds import FEEDS
from cityflow.plans.store import stored_records
from cityflow.functions.time import minutes
from cityflow.sources.messages import read_messages
from tests.conftest import data_dir


def test_new_files_are_taken_in_once(spark, scratch):
    source = read_messages(spark, data_dir("odd"), "counters")
    folder = os.path.join(scratch, "counter_messages.parquet")
    spec = FEEDS["counters"]
    for part in ("seq % 3 = 0", "seq % 3 = 1", "seq % 3 = 2"):
        source.where(part).write.mode("append").parquet(folder)
        for _ in range(2):
            stored = stored_records(spark, scratch, "counters")
            expected = accepted(spec.parse(read_messages(spark, scratch, "counters")), spec.stored_columns)
            assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_a_table_without_accepted_messages_is_empty(spark, scratch):
    # Made-up text that is no message.
    spark.sql("SELECT 1L AS seq, timestamp'2026-03-01' AS ingest_ts, 'x' AS value").write.parquet(os.path.join(scratch, "parking_messages.parquet"))
    assert stored_records(spark, scratch, "parking", dt.datetime(2026, 3, 1), minutes(5)).isEmpty()
