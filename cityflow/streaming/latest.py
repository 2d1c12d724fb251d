"""Latest state per entity, kept current as messages arrive.

The stream is normalised as in batch and reduced with the same
``max(struct(timestamp, seq, ...))`` aggregate per key. Spark keeps one row
per entity in its checkpointed state store, so out-of-order arrival and
restarts do not change the result. Each micro-batch publishes the whole
current state as a new version of the state table,
``<table>/version=<batch_id>`` (a replayed batch rewrites its own version);
readers take the newest version, and older versions written by the same
run are removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.operators.layers import latest_counters, latest_parking, latest_stations, latest_traffic
from cityflow.operators.normalise import FeedSpec, accepted
from cityflow.session import drop_folder
from cityflow.sources.tables import read_or_empty

LATEST = {
    "stations": latest_stations,
    "traffic": latest_traffic,
    "counters": latest_counters,
    "parking": lambda records: latest_parking(records, with_tipo=True),
}


def start_latest_stream(
    messages: DataFrame,
    spec: FeedSpec,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Maintain ``table`` as the newest accepted record of every entity of ``spec``'s feed.

    Versions this query wrote earlier in the same run are removed once
    ``keep_versions`` newer ones exist, so the table does not grow with the
    number of micro-batches; a reader that picked a version a moment ago
    still finds it.
    """
    state = LATEST[spec.name](accepted(spec.parse(messages), spec.stored_columns))
    spark = messages.sparkSession
    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("version", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(table)
        )
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > max(keep_versions, 1):
            drop_folder(spark, os.path.join(table, f"version={written.pop(0)}"))

    return (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_latest(spark: SparkSession, table: str, empty_schema=None) -> DataFrame:
    """The newest published version of a state table (without the version column).

    Before any version is published, an empty frame of ``empty_schema`` (when given).
    """
    if empty_schema is not None:
        df = read_or_empty(spark, table, empty_schema)
        if "version" not in df.columns:
            return df
    else:
        df = spark.read.parquet(table)
    newest = df.agg(F.max("version")).scalar()
    return df.where(F.col("version") == newest).drop("version")
