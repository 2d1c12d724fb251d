"""Merging finished dates: rows stay the same through merges, replays and late rows."""

from __future__ import annotations

from collections import Counter

from cityflow.plans.compaction import current_rows, finished_dates, merge_finished_dates, merged_path
from cityflow.plans.feeds import FEEDS
from cityflow.plans.store import stored_schema
from cityflow.sources.messages import read_messages
from cityflow.streaming.feeds import feed_batch_writer
from tests.conftest import data_dir

SPEC = FEEDS["counters"]


def test_merges_replays_and_late_rows_keep_every_row(spark, scratch):
    messages = read_messages(spark, data_dir("odd"), "counters").where("seq IS NOT NULL").cache()
    write, schema = feed_batch_writer(SPEC, scratch), stored_schema(spark, "counters")

    def rows():
        return Counter(str(r) for r in current_rows(spark, scratch, SPEC, schema).drop("file", "upto").collect())

    def days():
        return {r.day: (r.stored, r.files) for r in finished_dates(spark, scratch, SPEC, schema).collect()}

    for batch in range(4):
        write(messages.where(f"seq % 5 = {batch}"), batch)
    before, loose = rows(), days()
    assert max(files for _, files in loose.values()) >= 4
    merge_finished_dates(spark, scratch, SPEC, schema)
    assert rows() == before
    assert days() == {day: (stored, 1) for day, (stored, _) in loose.items()}

    files = set(spark.read.parquet(merged_path(scratch, "counters")).inputFiles())
    write(messages.where("seq % 5 = 2"), 2)
    assert rows() == before
    merge_finished_dates(spark, scratch, SPEC, schema)
    assert rows() == before and set(spark.read.parquet(merged_path(scratch, "counters")).inputFiles()) == files

    write(messages.where("seq % 5 = 4"), 4)
    late = rows()
    assert sum(late.values()) > sum(before.values())
    merge_finished_dates(spark, scratch, SPEC, schema, file_rows=20)
    assert rows() == late
    assert all(files <= -(-stored // 20) for stored, files in days().values())
