"""The dashboard's station panels: totals, means, per-name sums, top five and gauges.

All take the accepted station records (ingest-time stamping), an ``as_of``
instant and a trailing ``Span``; a record is in range when
``as_of - span <= timestamp <= as_of``. Sums and means cover every reading
in range, repeats included. Global aggregates combine partially in each task
and finish on one row; per-name sums shuffle only partial sums; top five is
an exact ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions.time import Span, in_range, instant


def in_window(records: DataFrame, as_of, span: Span, ts: str = "timestamp") -> DataFrame:
    """Records with ``as_of - span <= ts <= as_of``."""
    return records.where(in_range(F.col(ts), instant(as_of), span))


def zero_if_null(c: Column) -> Column:
    """A sum over no (non-null) rows shows 0, as the gauges do."""
    return F.coalesce(c, F.lit(0).cast("bigint"))


def total(records: DataFrame, column: str, as_of, span: Span, name: str | None = None) -> DataFrame:
    """One row: the sum of ``column`` over in-range rows, 0 when none."""
    return in_window(records, as_of, span).agg(zero_if_null(F.sum(column)).alias(name or f"total_{column}"))


def mean_with_percent(records: DataFrame, column: str, as_of, span: Span) -> DataFrame:
    """One row: the mean of ``column`` over in-range rows and ``percent`` = mean / 100.

    ``percent`` is the position on the panel's fixed 0..100 scale, not an
    occupancy. Both are null when no non-null value is in range.
    """
    mean = F.avg(F.col(column).cast("double"))
    return (
        in_window(records, as_of, span)
        .agg(mean.alias(f"avg_{column}"))
        .withColumn("percent", percent_of_range(F.col(f"avg_{column}")))
    )


def percent_of_range(x: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Position of ``x`` on a gauge's fixed ``lo..hi`` scale as a fraction."""
    return (x - F.lit(lo)) / F.lit(hi - lo)


def sum_by_name(records: DataFrame, as_of, span: Span, columns: Sequence[str] = ("empty_slots", "free_bikes")) -> DataFrame:
    """Per exact station name (nulls left out): sums of ``columns``, 0 when all null."""
    return (
        in_window(records, as_of, span)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(*[zero_if_null(F.sum(c)).alias(c) for c in columns])
    )


def top_names(sums: DataFrame, column: str, n: int = 5) -> DataFrame:
    """First ``n`` names by ``column`` descending, then name ascending (code-point order).

    ``rank`` is 1..n; ``total`` is the summed value. There is no 'other' row.
    Plans as one ``TakeOrderedAndProject``; the rank is numbered on at most
    ``n`` rows.
    """
    top = sums.orderBy(F.col(column).desc(), F.col("name").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(column).desc(), F.col("name").asc()))
    return top.select(rank.cast("int").alias("rank"), "name", F.col(column).cast("bigint").alias("total"))


# Gauge stops and labels as the saved dashboard declares them.
EMPTY_SLOTS_STOPS = (0, 1000, 2000, 5000)
EMPTY_SLOTS_COLORS = ("red", "yellow", "green")
FREE_BIKES_STOPS = (0, 2000, 6000, 10000)
FREE_BIKES_COLORS = ("green", "yellow", "red")


def gauge_band(value: Column, stops: Sequence[float]) -> Column:
    """Band index of ``value`` between consecutive ``stops`` (half-open), clamped at both ends."""
    band = F.lit(0)
    for i, stop in enumerate(stops[1:-1], start=1):
        band = F.when(value >= F.lit(stop), F.lit(i)).otherwise(band)
    return band.cast("int")


def band_label(band: Column, labels: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), band + 1)


def gauge(records: DataFrame, column: str, as_of, span: Span, stops: Sequence[float], colors: Sequence[str]) -> DataFrame:
    """One row: trailing-range ``total``, its ``band`` and ``color``."""
    t = total(records, column, as_of, span, "total")
    band = gauge_band(F.col("total"), stops)
    return t.select("total", band.alias("band"), band_label(band, colors).alias("color"))
