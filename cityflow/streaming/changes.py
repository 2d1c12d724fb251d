"""Latest state per entity in hashed buckets, of which each micro-batch writes only those that changed.

For feeds with many entities, of which few change at a time. The table is laid
out as ``bucket=<hash>/version=<batch_id>``. A micro-batch merges its changes into
the newest earlier version of the buckets they fall into, and leaves all other
buckets alone. No version is ever rewritten in place but by a replay of its own
batch, so a crash at any point loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cityflow.operators.normalise import FeedSpec, accepted
from cityflow.session import drop_folder
from cityflow.sources.tables import read_or_empty
from cityflow.streaming.latest import LATEST

BUCKETS = 64


def _newest(rows: DataFrame) -> DataFrame:
    """The rows of each bucket's newest version. What is broadcast has one row per bucket."""
    newest = rows.groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["bucket", "version"], "left_semi")


def merge_changes(changes: DataFrame, table: str, key: str, batch_id: int, buckets: int = BUCKETS) -> list[int]:
    """Merge the newest records of some entities into ``table`` as version ``batch_id``; return the buckets written.

    ``changes`` has one row per ``key``, with ``timestamp`` and ``seq``. Records that the table already
    has, or has newer ones of, change nothing. ``buckets`` must stay the same for a table's lifetime.
    """
    spark = changes.sparkSession
    placed = changes.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    schema = StructType([*placed.schema.fields]).add("version", "long")
    stored = _newest(read_or_empty(spark, table, schema).where(F.col("version") < batch_id)).select(*placed.columns)
    known = stored.select(F.col(key).alias("known"), F.struct("timestamp", "seq").alias("at"))
    as_new = (F.col(key) == F.col("known")) & (F.col("at") >= F.struct("timestamp", "seq"))
    news = placed.join(known, as_new, "left_anti").persist()
    try:
        touched = sorted(row["bucket"] for row in news.select("bucket").distinct().collect())
        if touched:
            kept = stored.where(F.col("bucket").isin(touched)).join(news.select(key), key, "left_anti")
            (
                news.unionByName(kept)
                .withColumn("version", F.lit(batch_id).cast("long"))
                .repartition("bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "version")
                .parquet(table)
            )
    finally:
        news.unpersist()
    return touched


def start_changes_stream(
    messages: DataFrame, spec: FeedSpec, table: str, checkpoint: str, key: str, trigger: dict | None = None, buckets: int = BUCKETS
) -> StreamingQuery:
    """Maintain ``table`` as the newest accepted record of every entity, writing only the buckets that changed.

    Of the versions that this run wrote, each bucket keeps two, so that a reader that has just picked one still finds it.
    Those of earlier runs stay, at most two a bucket for each restart; readers skip them.
    """
    spark = messages.sparkSession
    written: dict[int, list[int]] = {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        for bucket in merge_changes(batch, table, key, batch_id, buckets):
            versions = written.setdefault(bucket, [])
            if batch_id not in versions:
                versions.append(batch_id)
            while len(versions) > 2:
                drop_folder(spark, os.path.join(table, f"bucket={bucket}", f"version={versions.pop(0)}"))

    return (
        LATEST[spec.name](accepted(spec.parse(messages), spec.stored_columns))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_changes(spark: SparkSession, table: str, empty_schema: StructType) -> DataFrame:
    """The newest record of every entity; an empty frame of ``empty_schema`` before anything is written."""
    schema = StructType([*empty_schema.fields]).add("bucket", "integer").add("version", "long")
    return _newest(read_or_empty(spark, table, schema)).select(*empty_schema.names)
