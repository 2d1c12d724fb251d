"""Reading raw message tables.

A message table holds the envelope ``seq bigint, ingest_ts timestamp, value
string``: the broker offset, the publish time and the JSON text. Reads
project the envelope (column pruning) and, when a time range is known,
filter on ``ingest_ts`` before any JSON is parsed, so the bound reaches the
Parquet scan as a pushed filter and row groups outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions.time import Span, instant, range_start_py, to_datetime

MESSAGE_SCHEMA = "seq bigint, ingest_ts timestamp, value string"

FEED_TABLES = {
    "stations": "station_messages",
    "counters": "counter_messages",
    "parking": "parking_messages",
    "traffic": "traffic_messages",
}


def table_path(data_dir: str, table: str) -> str:
    """Path of a table in a folder of Parquet tables (``<dir>/<table>.parquet``)."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_messages(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """The envelope of one feed's message table, optionally bounded on ``ingest_ts``.

    ``since``/``until`` bound the *stored* time stamp (ingest time cut to whole
    seconds): a message is kept when its cut stamp can lie in ``[since, until]``.
    """
    df = read_table(spark, data_dir, FEED_TABLES[feed]).select(
        F.col("seq").cast("bigint"), F.col("ingest_ts").cast("timestamp"), F.col("value").cast("string")
    )
    return bound_ingest(df, since, until)


def bound_ingest(df: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Keep envelopes whose ingest time, cut to seconds, can fall in ``[since, until]``."""
    if since is not None:
        df = df.where(F.col("ingest_ts") >= instant(to_datetime(since) - dt.timedelta(seconds=1)))
    if until is not None:
        df = df.where(F.col("ingest_ts") < instant(to_datetime(until) + dt.timedelta(seconds=1)))
    return df


def read_feed_window(
    spark: SparkSession, data_dir: str, feed: str, as_of: dt.datetime, span: Span
) -> DataFrame:
    """Envelopes that can hold a record stamped in ``[as_of - span, as_of]``."""
    return read_messages(spark, data_dir, feed, range_start_py(as_of, span), as_of)


def latest_ingest_instant(spark: SparkSession, data_dir: str, *feeds: str) -> dt.datetime | None:
    """The newest ingest time over ``feeds``, cut to whole seconds: the replay's 'now'.

    One global aggregate; only the single result row comes back to the Spark driver.
    """
    frames = [read_table(spark, data_dir, FEED_TABLES[f]).select("ingest_ts") for f in feeds]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    cut = F.unix_micros(F.date_trunc("second", F.col("ingest_ts").cast("timestamp")))
    return from_micros(union.agg(F.max(cut).alias("m")).first()["m"])


def ingest_span(spark: SparkSession, data_dir: str, feed: str) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last ingest time of a feed, cut to seconds (one aggregate row)."""
    cut = F.unix_micros(F.date_trunc("second", F.col("ingest_ts").cast("timestamp")))
    row = read_table(spark, data_dir, FEED_TABLES[feed]).agg(F.min(cut).alias("lo"), F.max(cut).alias("hi")).first()
    if row["lo"] is None:
        return None
    return from_micros(row["lo"]), from_micros(row["hi"])


def from_micros(us: int | None) -> dt.datetime | None:
    """UTC datetime from epoch microseconds (None stays None)."""
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(us))
