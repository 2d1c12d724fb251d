"""Latest record per entity.

The newest record of each key is ``max`` over ``struct(time, seq, fields...)``
grouped by the key: newest time wins and ties go to the greater ``seq``
(rows that share a ``seq`` are copies, so the rest of the struct never
decides). Unlike a ``row_number`` window, the aggregate combines map-side,
so a key holding a large share of all rows is reduced in every input task
before the shuffle; and the same expression runs on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    time: str = "timestamp",
    tie: str = "seq",
) -> DataFrame:
    """One row per non-null ``key``: the record with the greatest ``(time, tie)``.

    ``columns`` are carried from that record; output is ``key, tie, time, *columns``
    (without repeats).
    """
    carried = [c for c in columns if c not in (key, time, tie)]
    newest = F.max(F.struct(F.col(time).alias(time), F.col(tie).alias(tie), *[F.col(c) for c in carried]))
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest.alias("_newest"))
        .select(key, *[F.col(f"_newest.{c}").alias(c) for c in (tie, time, *carried)])
    )
