"""One lasting table of accepted records per feed, which panels, layers, replays and exports read.

Message tables are append logs: files are added to them and never rewritten. Each feed has a stream from its message
table to its stored table, partitioned by UTC date, and the stream's checkpoint knows which files are stored. Before a read,
new files are taken in; messages that are stored already aren't parsed again.

The tables lie under the folder in ``spark.cityflow.tables``, where they outlast the application. Without that setting
they lie in a new folder under the work root and last as long as the application. One application at a time may take
in files of a feed.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityflow.functions.time import Span, epoch_micros, range_start_py
from cityflow.operators.normalise import accepted
from cityflow.plans.compaction import current_rows, finished_dates, merge_finished_dates
from cityflow.plans.feeds import FEEDS
from cityflow.session import run_folder
from cityflow.sources.messages import FEED_TABLES, MESSAGE_SCHEMA, from_micros, table_path
from cityflow.streaming.feeds import start_feed_stream
from cityflow.streaming.sources import message_stream, table_location

TABLES_SETTING = "spark.cityflow.tables"

_lock = threading.Lock()
_roots: dict[str, str] = {}
_taken_in: dict[tuple[str, str, str], tuple] = {}


def tables_root(spark: SparkSession) -> str:
    """The folder of this application's lasting tables."""
    given = spark.conf.get(TABLES_SETTING, None)
    return given or _roots.setdefault(spark.sparkContext.applicationId, run_folder(spark, "feed-tables"))


def _content(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """What changes when files are added to a table: its length, number of files and time of change."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(folder)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(folder).getModificationTime()


def take_in(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Store the messages of new files, if there are any; returns the folder of the feed's records and quarantine."""
    root = os.path.join(tables_root(spark), hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    path = table_path(data_dir, FEED_TABLES[feed])
    with _lock:
        content = _content(spark, path)
        if _taken_in.get((root, feed, path)) != content:
            messages = message_stream(spark, *table_location(spark, path))
            start_feed_stream(messages, FEEDS[feed], root, os.path.join(root, "checkpoints", feed)).awaitTermination()
            _taken_in[root, feed, path] = content
    return root


def stored_schema(spark: SparkSession, feed: str) -> StructType:
    """The columns of a feed's stored table."""
    spec = FEEDS[feed]
    return accepted(spec.parse(spark.createDataFrame([], MESSAGE_SCHEMA)), spec.stored_columns).schema


def stored_records(spark: SparkSession, data_dir: str, feed: str, as_of=None, span: Span | None = None) -> DataFrame:
    """Accepted records of ``feed`` with the texts kept for exports, up to date with its message table.

    With ``as_of`` and ``span``, only the dates that the range ``[as_of - span, as_of]`` touches are read.
    """
    spec = FEEDS[feed]
    records = current_rows(spark, take_in(spark, data_dir, feed), spec, stored_schema(spark, feed))
    if span is not None:
        first, last = (F.lit(t.date()) for t in (range_start_py(as_of, span), from_micros(epoch_micros(as_of))))
        records = records.where(F.col("date").between(first, last))
    return records.select(*spec.stored_columns)


def compact_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of every feed's finished dates; the rows and data files that each such date has afterwards."""
    out = None
    for feed, spec in FEEDS.items():
        root, schema = take_in(spark, data_dir, feed), stored_schema(spark, feed)
        merge_finished_dates(spark, root, spec, schema)
        part = finished_dates(spark, root, spec, schema)
        out = part if out is None else out.unionByName(part)
    return out
