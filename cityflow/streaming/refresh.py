"""Timer-driven dashboard refresh against the stored feed tables.

A trailing range changes even when no data arrives, so the refresh is driven
by a ``rate`` source rather than by the feeds: each trigger of the panel
query (every 300 s) evaluates every non-map panel at one ``as_of``, and each
trigger of the map query (every 180 s) the map feature table, and publishes
the result under ``as_of``-keyed partitions. A replayed trigger rewrites the
same ``batch_id`` partition. ``clock`` supplies ``as_of`` (the trigger time by
default), so a refresh can be reproduced.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.functions.time import instant
from cityflow.plans.dashboard import map_overlay, panels

Clock = Callable[[int], dt.datetime]


def _utc_now(_batch_id: int) -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _publish(df: DataFrame, path: str, batch_id: int, as_of: dt.datetime) -> None:
    (
        df.withColumn("as_of", instant(as_of))
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_refresh(
    spark: SparkSession,
    load_tables: Callable[[], dict[str, DataFrame]],
    out_dir: str,
    checkpoint_dir: str,
    panel_seconds: int = 300,
    map_seconds: int = 180,
    clock: Clock = _utc_now,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the panel and map refresh queries; ``load_tables`` returns the stored feed tables.

    Returns the two running queries (panels, map).
    """

    def refresh_panels(_ticks: DataFrame, batch_id: int) -> None:
        tables = load_tables()
        as_of = clock(batch_id)
        _publish(panels(tables["stations"], as_of), os.path.join(out_dir, "panels"), batch_id, as_of)

    def refresh_map(_ticks: DataFrame, batch_id: int) -> None:
        t = load_tables()
        as_of = clock(batch_id)
        features = map_overlay(t["stations"], t["traffic"], t["counters"], t["parking"], as_of)
        _publish(features, os.path.join(out_dir, "map"), batch_id, as_of)

    def start(fn, seconds: int, name: str) -> StreamingQuery:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
        return (
            ticks.writeStream.foreachBatch(fn)
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .trigger(processingTime=f"{seconds} seconds")
            .start()
        )

    return start(refresh_panels, panel_seconds, "panels"), start(refresh_map, map_seconds, "map")


def refresh_once(
    spark: SparkSession, load_tables: Callable[[], dict[str, DataFrame]], out_dir: str, checkpoint_dir: str, as_of: dt.datetime
) -> DataFrame:
    """Run the timer-driven refresh until panels and map are published once; returns the panel set with its ``as_of``."""
    running = start_refresh(spark, load_tables, out_dir, checkpoint_dir, clock=lambda _batch_id: as_of)
    try:
        for query in running:
            while query.isActive and query.lastProgress is None:
                time.sleep(0.2)
            if query.exception():
                raise query.exception()
    finally:
        for query in running:
            query.stop()
    return spark.read.parquet(os.path.join(out_dir, "panels")).where("batch_id = 0").drop("batch_id")
