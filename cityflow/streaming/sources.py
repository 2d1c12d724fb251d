"""Streaming sources over landed files.

Message and snapshot tables arrive as Parquet files in a folder; the file
source tracks which files each micro-batch read in its checkpoint, so a
restart resumes after the last committed batch. ``max_files_per_trigger``
bounds work per micro-batch; files written with ``L`` rows each
(:func:`land_messages`) turn that into a bound of ``L`` rows per batch.
On a broker the same bound is ``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.sources.messages import MESSAGE_SCHEMA

SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, target_id bigint, url string, fetched_at timestamp, status int, "
    "content_type string, body string"
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where a file stream finds a table: ``(folder, glob)``.

    A table written by Spark is a folder of part files and is streamed as is;
    a table held in one file is streamed from its parent folder, restricted
    to that file's name. The check goes through Hadoop's FileSystem, so it
    works for local, HDFS and object-store paths alike.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))


def message_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message envelopes ``seq, ingest_ts, value`` arriving as files in ``folder``."""
    return file_stream(spark, folder, MESSAGE_SCHEMA, glob, max_files_per_trigger)


def snapshot_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed HTTP snapshots arriving as files in ``folder``."""
    return file_stream(spark, folder, SNAPSHOT_SCHEMA, glob, max_files_per_trigger)


def land_messages(messages: DataFrame, folder: str, rows_per_file: int, lanes: int | None = None) -> list[str]:
    """Spool message envelopes to ``folder`` as Parquet files of exactly ``rows_per_file`` rows, but for the last.

    Rows are numbered within each partition of the scan and continue where the
    partition before it ended, so no task holds all of them. With ``lanes``, the files
    are dealt in turn into at most that many folders, each for a stream of its own.
    Returns the folders to stream from.
    """
    number = F.monotonically_increasing_id()
    rows = messages.select("seq", "ingest_ts", "value", F.shiftright(number, 33).alias("scan"), number.bitwiseAND((1 << 33) - 1).alias("place"))
    ends = rows.groupBy("scan").count().withColumn("end", F.sum("count").over(Window.orderBy("scan")))
    total = ends.agg(F.max("end")).first()[0] or 0
    files = max(1, -(-total // rows_per_file))
    file = F.floor((F.col("end") - F.col("count") + F.col("place")) / rows_per_file).cast("int")
    placed = rows.join(F.broadcast(ends), "scan").withColumn("file", file).repartitionById(files, F.col("file"))
    if lanes is None:
        placed.select("seq", "ingest_ts", "value").write.mode("errorifexists").parquet(folder)
        return [folder]
    lanes = min(lanes, files)
    dealt = placed.select("seq", "ingest_ts", "value", F.pmod("file", F.lit(lanes)).alias("lane"))
    dealt.write.mode("errorifexists").partitionBy("lane").parquet(folder)
    return [os.path.join(folder, f"lane={i}") for i in range(lanes if total else 0)]
