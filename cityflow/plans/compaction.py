"""Merge the small files that feed streams leave behind, date by date.

A stream writes one folder per date and micro-batch. A merge writes all rows of a finished date again, in files
whose number follows the date's size, to ``<root>/<feed>_merged/date=<d>/upto=<b>``: they hold every micro-batch up
to ``b``. Readers take a date's newest merge and the later micro-batches. A micro-batch that is replayed after its merge therefore
adds nothing, and late rows stay visible until the next merge takes them in. Spark moves each date's folder into place in one step once all its
files are written, so readers never see part of a merge, and an interrupted one is simply done again.

Merged files aren't deleted here: whoever owns the table's storage may delete micro-batches up to ``b`` once no stream
can replay them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.operators.normalise import FeedSpec
from cityflow.sources.tables import read_or_empty, stored_path

# Rows that a merged file holds, about.
FILE_ROWS = 1_000_000


def merged_path(root: str, feed: str) -> str:
    return os.path.join(root, f"{feed}_merged")


def current_rows(spark: SparkSession, root: str, spec: FeedSpec, schema: StructType) -> DataFrame:
    """The stored rows of a feed, each once, with ``date``, ``file`` and ``upto``: the last micro-batch that the file holds.

    ``schema`` has the stored columns; it serves for tables without rows.
    """
    columns = [*[f.name for f in schema], "date", "upto", "file"]
    none = StructType(list(schema)).add("date", "date")
    loose = read_or_empty(spark, stored_path(root, spec.name), StructType(list(none)).add("batch_id", "long"))
    loose = loose.withColumn("upto", F.col("batch_id").cast("bigint")).withColumn("file", F.input_file_name()).select(*columns)
    merged = read_or_empty(spark, merged_path(root, spec.name), StructType(list(none)).add("upto", "long"))
    if not merged.inputFiles():
        return loose
    merged = merged.withColumn("upto", F.col("upto").cast("bigint")).withColumn("file", F.input_file_name()).select(*columns)
    # One row per merged date.
    newest = F.broadcast(merged.groupBy(F.col("date").alias("day")).agg(F.max("upto").alias("newest")))
    later = loose.join(newest, F.col("date") == F.col("day"), "left").where("newest IS NULL OR upto > newest")
    return merged.join(newest, (F.col("date") == F.col("day")) & (F.col("upto") == F.col("newest"))).unionByName(later).select(*columns)


def merge_finished_dates(spark: SparkSession, root: str, spec: FeedSpec, schema: StructType, file_rows: int = FILE_ROWS) -> None:
    """Merge every date of a feed that has a later date and micro-batches since its last merge."""
    rows = current_rows(spark, root, spec, schema)
    batches = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.max("upto").alias("last"))
    merged = read_or_empty(spark, merged_path(root, spec.name), "date date, upto bigint").groupBy("date").agg(F.max("upto").alias("done"))
    newest = batches.agg(F.max("date")).first()[0]
    if newest is None:
        return
    due = batches.where(F.col("date") < F.lit(newest)).join(merged, "date", "left").where("done IS NULL OR last > done")
    due = due.select(F.col("date").alias("day"), "last", F.ceil(F.col("n") / file_rows).alias("files")).collect()
    if not due:
        return
    # One row per date, at most as many as the table has folders.
    plan = F.broadcast(spark.createDataFrame(due, "day date, last bigint, files bigint"))
    placed = rows.join(plan, F.col("date") == F.col("day")).withColumn("part", F.pmod(F.xxhash64("seq"), F.col("files")))
    (
        placed.repartition("date", "part")
        .select(*[f.name for f in schema], "date", F.col("last").alias("upto"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "upto")
        .parquet(merged_path(root, spec.name))
    )


def finished_dates(spark: SparkSession, root: str, spec: FeedSpec, schema: StructType) -> DataFrame:
    """``feed, day, stored, files`` for every date of a feed that has a later one."""
    rows = current_rows(spark, root, spec, schema)
    days = rows.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("stored"), F.count_distinct("file").alias("files"))
    newest = days.agg(F.max("day")).first()[0]
    return days.where(F.col("day") < F.lit(newest)).select(F.lit(spec.name).alias("feed"), "day", "stored", "files")
