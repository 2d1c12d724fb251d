"""Helpers that several corpus operators share: repeatable hashes, stored steps, gapless numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.session import drop_folder, run_folder

# Runs of anything but white space (space, tab, line feed, vertical tab, form feed, carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(*parts: Column) -> Column:
    """A repeatable number in (0, 1] drawn from the hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 33) + 1) / F.lit(float(1 << 31))


def write_step(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free its shuffle files at once, which otherwise stay until the driver collects garbage."""
    setting, spark = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared work folder and read back.

    Cuts the lineage: later jobs read the files, which any executor can reach
    and which outlive the executor that wrote them.
    """
    path = run_folder(df.sparkSession, step)
    write_step(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Stored steps of one operator, each deleted once nothing reads it any more.

    ``keep`` stores a step like :func:`stored`. ``drop`` deletes steps by name, and must follow the job
    that wrote what was computed from them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: dict[str, str] = {}

    def keep(self, df: DataFrame, step: str) -> DataFrame:
        self.folders[step] = run_folder(self.spark, step)
        write_step(df, self.folders[step])
        return self.spark.read.schema(df.schema).parquet(self.folders[step])

    def drop(self, *steps: str) -> None:
        for step in steps:
            drop_folder(self.spark, self.folders.pop(step))


def numbered(rows: DataFrame, group: str, order: list[str], into: str, parts: int = 1024) -> DataFrame:
    """Add ``into``: gapless numbers from 0 within each value of ``group``.

    Each group is cut into ``parts`` by the hash of its ``order`` columns, the
    parts are numbered side by side, and each starts where the one before it
    ends. No task holds a whole group, and the rows are shuffled once.
    ``rows`` must not have columns named ``part``, ``first`` or ``n``.
    """
    cut = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return cut.withColumn(into, within).join(starts, [group, "part"]).withColumn(into, F.col(into) + F.col("first")).drop("part", "first")
