"""Continuous feed normalisation: stored table plus quarantine, exactly once.

Each micro-batch is parsed once and written in one pass: accepted records to
``<root>/<feed>/kind=stored`` and rejects to ``<root>/<feed>/kind=quarantine``,
both partitioned by ``date`` and ``batch_id``. Writes use dynamic partition
overwrite, so replaying a micro-batch after a restart replaces exactly the
files that batch wrote before: nothing is lost or stored twice, whatever the
micro-batch boundaries. There is no window, watermark or deduplication: late
and repeated messages are appended like any other, as in batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.operators.normalise import REJECT_COLUMNS, FeedSpec, accepted, both_outputs
from cityflow.sources.tables import feed_path, quarantine_path, read_or_empty, stored_path


def tap_path(root: str, feed: str) -> str:
    return os.path.join(root, f"{feed}_tap")


def _replace_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...], fmt: str = "parquet") -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .format(fmt)
        .save(path)
    )


def feed_batch_writer(spec: FeedSpec, root: str, tap: bool = False) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that parses and stores one micro-batch of ``spec``'s messages."""
    write = parsed_batch_writer(spec, root, tap)
    return lambda batch, batch_id: write(both_outputs(spec.parse(batch), spec), batch_id)


def parsed_batch_writer(spec: FeedSpec, root: str, tap: bool = False) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that stores one micro-batch of ``spec``'s parsed messages (:func:`both_outputs`).

    Stored records and quarantine are written in one pass; only with a tap,
    which is a second output, is the parsed batch cached for its two writes.
    """

    def write(parsed: DataFrame, batch_id: int) -> None:
        if tap:
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _replace_batch(parsed, feed_path(root, spec.name), batch_id, ("kind", "date"))
            if tap:
                lines = accepted(parsed, spec.record_columns).select(
                    F.to_json(F.struct(*spec.record_columns)).alias("value")
                )
                _replace_batch(lines, tap_path(root, spec.name), batch_id, (), fmt="text")
        finally:
            if tap:
                parsed.unpersist()

    return write


def start_feed_stream(
    messages: DataFrame,
    spec: FeedSpec,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    tap: bool = False,
    name: str | None = None,
    lane: tuple[int, int] = (0, 1),
) -> StreamingQuery:
    """Start normalising a message stream into ``root``; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what
    is available, then stop). The rules for parsing are part of the stream, so they
    are put together once and not for each micro-batch. Several streams may store one
    feed side by side: ``lane`` is a stream's number from 0 and how many there are, which
    stays the same over restarts, and keeps their micro-batches apart.
    """
    write = parsed_batch_writer(spec, root, tap)
    number, lanes = lane
    writer = (
        both_outputs(spec.parse(messages), spec)
        .writeStream.foreachBatch(lambda batch, batch_id: write(batch, batch_id * lanes + number))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_stored(spark: SparkSession, root: str, spec: FeedSpec, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The stored records of a feed (record columns by default)."""
    return spark.read.parquet(stored_path(root, spec.name)).select(*(columns or spec.record_columns))


def read_quarantine(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    empty = "seq bigint, ingest_ts timestamp, value string, reason string"
    return read_or_empty(spark, quarantine_path(root, spec.name), empty).select(*REJECT_COLUMNS)
