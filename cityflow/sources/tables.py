"""Stored tables: reading with a known schema, and the wildcard index-pattern scan."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def feed_path(root: str, feed: str) -> str:
    """Folder of one feed's stored records and quarantine, partitioned by ``kind`` (and ``date``)."""
    return os.path.join(root, feed)


def stored_path(root: str, feed: str) -> str:
    """The stored records of a feed: ``<root>/<feed>/kind=stored``, partitioned by UTC date."""
    return os.path.join(root, feed, "kind=stored")


def quarantine_path(root: str, feed: str) -> str:
    """The quarantined messages of a feed: ``<root>/<feed>/kind=quarantine``, partitioned by UTC date."""
    return os.path.join(root, feed, "kind=quarantine")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when no row was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def pattern_scan(tables: Sequence[DataFrame]) -> DataFrame:
    """Several tables read as one, matched by column name (a wildcard index pattern).

    Columns missing from a table read as null; column order follows the first table.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out.select(*tables[0].columns, *[c for c in out.columns if c not in tables[0].columns])


def matching_tables(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Names of the tables under ``root`` that have stored records and match a wildcard ``pattern`` such as ``stations*``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored_path(root, pattern))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def read_pattern(spark: SparkSession, root: str, pattern: str, schema: StructType | str) -> DataFrame:
    """All stored tables that match ``pattern``, read as one; columns of ``schema`` come first, and those that no table has are null.

    Where a column's type differs between tables, Spark's common type holds (an integer and a decimal give a double).
    """
    tables = [spark.read.parquet(stored_path(root, name)) for name in matching_tables(spark, root, pattern)]
    return pattern_scan([spark.createDataFrame([], schema), *tables])
