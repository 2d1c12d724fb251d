"""Continuous split of landed station snapshots into station messages.

Each micro-batch of new snapshot files is split (a narrow ``posexplode``) and
written to ``<root>/split`` and the quarantine of unsplittable 2xx snapshots
to ``<root>/split_quarantine``, partitioned by ``batch_id`` with dynamic
overwrite, so a restart from the checkpoint neither loses nor repeats rows.
The published messages under ``<root>/messages`` feed the station normalisers. Each has its own
number, and those of later micro-batches are higher.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.sources.messages import from_micros
from cityflow.sources.snapshots import (
    SPLIT_COLUMNS,
    Fetcher,
    as_messages,
    fetch_polls,
    land_snapshots,
    polls_due_between,
    split_snapshots,
    unsplittable_snapshots,
)
from cityflow.sources.tables import read_or_empty


# A micro-batch numbers its messages from its id times two to this power.
BATCH_BITS = 36


def _replace(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_snapshot_split(snapshots: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        split = split_snapshots(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _replace(split, os.path.join(root, "split"), batch_id)
            _replace(as_messages(split, batch_id << BATCH_BITS), os.path.join(root, "messages"), batch_id)
            _replace(unsplittable_snapshots(batch), os.path.join(root, "split_quarantine"), batch_id)
        finally:
            split.unpersist()

    return (
        snapshots.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_split(spark: SparkSession, root: str) -> DataFrame:
    schema = "snapshot_id bigint, pos int, fetched_at timestamp, value string"
    return read_or_empty(spark, os.path.join(root, "split"), schema).select(*SPLIT_COLUMNS)


def start_poller(
    spark: SparkSession,
    targets: DataFrame,
    out_dir: str,
    checkpoint: str,
    network: str,
    tick_seconds: int = 5,
    fetch: Fetcher | None = None,
    ticks: DataFrame | None = None,
) -> StreamingQuery:
    """Poll the enabled targets on their periods, continuously, landing each response as a snapshot.

    ``ticks`` is a stream with one row per second, in ``timestamp`` (a ``rate``
    source by default). Every micro-batch fetches, on the executors, the polls
    whose period boundary fell within the seconds it holds, so a late batch
    covers more of them and misses none. Responses land under
    ``out_dir/batch_id=<n>``; a replayed batch rewrites its own partition.
    ``fetch`` is injectable.
    """

    def poll(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
        if first is None:
            return
        polls = polls_due_between(targets, from_micros(first) - dt.timedelta(seconds=1), from_micros(last), network)
        _replace(land_snapshots(fetch_polls(polls, fetch)), out_dir, batch_id)

    seconds = ticks if ticks is not None else spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return (
        seconds.writeStream.foreachBatch(poll)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{tick_seconds} seconds")
        .start()
    )
