"""Batch load of the four message tables into stored, date-partitioned feed tables.

Per feed, one pass parses every message once and writes both outputs:
accepted records to ``<root>/<feed>/kind=stored`` and rejected messages with
their reason to ``<root>/<feed>/kind=quarantine``, each partitioned by UTC
``date``. Nothing is cached and nothing is shuffled: each task writes the
dates it holds. ``mode="replace"`` (the backfill) uses dynamic partition
overwrite, so a rerun over the same input replaces the dates it writes and
never appends twice; ``mode="append"`` adds rows for incremental loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.normalise import REJECT_COLUMNS, FeedSpec, both_outputs
from cityflow.plans.feeds import FEEDS
from cityflow.sources.messages import read_messages
from cityflow.sources.tables import feed_path, quarantine_path, read_or_empty, stored_path


def write_partitioned(df: DataFrame, path: str, partitions=("date",), mode: str = "replace") -> None:
    """Write ``df`` partitioned by ``partitions``: replace the partitions it holds, or append."""
    writer = df.write.partitionBy(*partitions)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError("mode must be 'replace' or 'append'")
    writer.parquet(path)


def store_feed(spec: FeedSpec, messages: DataFrame, root: str, mode: str = "replace") -> None:
    """Parse one feed's messages once and write stored records and quarantine in the same pass."""
    write_partitioned(both_outputs(spec.parse(messages), spec), feed_path(root, spec.name), ("kind", "date"), mode)


def read_stored(spark: SparkSession, root: str, spec: FeedSpec, columns=None) -> DataFrame:
    """Stored records of a feed (record columns by default)."""
    return spark.read.parquet(stored_path(root, spec.name)).select(*(columns or spec.record_columns))


def read_quarantine(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Quarantined messages of a feed: ``seq, ingest_ts, value, reason``."""
    empty = "seq bigint, ingest_ts timestamp, value string, reason string"
    return read_or_empty(spark, quarantine_path(root, spec.name), empty).select(*REJECT_COLUMNS)


def backfill(spark: SparkSession, data_dir: str, root: str, feeds=("stations", "counters", "parking", "traffic")) -> DataFrame:
    """Load every feed into ``root`` and report ``feed, day, stored, rejected``.

    One row per feed and UTC date with at least one stored row; ``rejected``
    counts that feed's rejected messages ingested on that date.
    """
    reports = []
    for feed in feeds:
        store_feed(FEEDS[feed], read_messages(spark, data_dir, feed), root)
        counts = read_or_empty(spark, feed_path(root, feed), "kind string, date date").groupBy("date").agg(
            F.count(F.when(F.col("kind") == "stored", 1)).alias("stored"),
            F.count(F.when(F.col("kind") == "quarantine", 1)).alias("rejected"),
        )
        reports.append(
            counts.where(F.col("stored") > 0).select(
                F.lit(feed).alias("feed"), F.col("date").alias("day"), F.col("stored").cast("bigint"), F.col("rejected").cast("bigint")
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
