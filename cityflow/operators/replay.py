"""Replays of dashboard panels at every refresh instant of a past period.

Refresh instants are ``as_of_k = t0 + k * step`` for ``k = 0..K`` with
``as_of_K <= t1``. A record stamped ``ts`` is in the trailing range of
``as_of_k`` exactly when ``ts <= as_of_k <= ts + span``, so each record is
assigned to the ``k`` in ``[ceil((ts - t0) / step), floor((ts + span - t0) / step)]``:
at most ``span / step + 1`` instants, a bound set by the parameters rather
than the data. Records are expanded to their instants and aggregated per
instant with partial (map-side) aggregation; no instant-by-record cross
product is formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions.time import MICROS_PER_SECOND, Span, epoch_micros, in_range, range_start, to_datetime
from cityflow.operators.aggregates import zero_if_null


def refresh_count(t0: dt.datetime, t1: dt.datetime, step_seconds: float) -> int:
    """Number of refresh instants ``t0 + k*step <= t1`` (0 when ``t1 < t0``)."""
    total = epoch_micros(to_datetime(t1)) - epoch_micros(to_datetime(t0))
    step = int(round(step_seconds * MICROS_PER_SECOND))
    return total // step + 1 if total >= 0 else 0


def refresh_grid(spark: SparkSession, t0: dt.datetime, t1: dt.datetime, step_seconds: float) -> DataFrame:
    """``k, as_of`` for every refresh instant of the period."""
    n = refresh_count(t0, t1, step_seconds)
    step = int(round(step_seconds * MICROS_PER_SECOND))
    return spark.range(0, n).select(
        F.col("id").alias("k"), F.timestamp_micros(F.lit(epoch_micros(to_datetime(t0))) + F.col("id") * F.lit(step)).alias("as_of")
    )


def assign_instants(
    records: DataFrame, t0: dt.datetime, t1: dt.datetime, step_seconds: float, span: Span, ts: str = "timestamp"
) -> DataFrame:
    """Each record repeated once per refresh instant whose trailing range holds it, with ``k``."""
    if span.months:
        raise ValueError("replays take an exact span, not calendar months")
    n = refresh_count(t0, t1, step_seconds)
    step = float(int(round(step_seconds * MICROS_PER_SECOND)))
    offset = F.unix_micros(F.col(ts)) - F.lit(epoch_micros(to_datetime(t0)))
    k_lo = F.greatest(F.ceil(offset / F.lit(step)), F.lit(0)).cast("bigint")
    k_hi = F.least(F.floor((offset + F.lit(span.micros)) / F.lit(step)), F.lit(n - 1)).cast("bigint")
    return (
        records.withColumn("_lo", k_lo)
        .withColumn("_hi", k_hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("k", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        .drop("_lo", "_hi")
    )


def _instant_of(k: Column, t0: dt.datetime, step_seconds: float) -> Column:
    step = int(round(step_seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(F.lit(epoch_micros(to_datetime(t0))) + k * F.lit(step))


def gauge_history(
    spark: SparkSession,
    records: DataFrame,
    t0: dt.datetime,
    t1: dt.datetime,
    step_seconds: float = 300.0,
    total_span: Span = Span(seconds=300),
    mean_span: Span = Span(seconds=420),
) -> DataFrame:
    """Gauge totals (``total_span``) and means (``mean_span``) at every refresh instant.

    Instants with no data are kept: totals 0, means null.
    """
    wide = total_span if total_span.micros >= mean_span.micros else mean_span
    expanded = assign_instants(records, t0, t1, step_seconds, wide)
    as_of = _instant_of(F.col("k"), t0, step_seconds)
    ts_us = F.unix_micros(F.col("timestamp"))
    in_total = ts_us >= F.unix_micros(as_of) - F.lit(total_span.micros)
    in_mean = ts_us >= F.unix_micros(as_of) - F.lit(mean_span.micros)
    per_k = expanded.groupBy("k").agg(
        F.sum(F.when(in_total, F.col("empty_slots"))).alias("total_empty_slots"),
        F.sum(F.when(in_total, F.col("free_bikes"))).alias("total_free_bikes"),
        F.avg(F.when(in_mean, F.col("empty_slots")).cast("double")).alias("avg_empty_slots"),
        F.avg(F.when(in_mean, F.col("free_bikes")).cast("double")).alias("avg_free_bikes"),
    )
    grid = refresh_grid(spark, t0, t1, step_seconds)
    return grid.join(per_k, "k", "left").select(
        "as_of",
        zero_if_null(F.col("total_empty_slots")).alias("total_empty_slots"),
        zero_if_null(F.col("total_free_bikes")).alias("total_free_bikes"),
        "avg_empty_slots",
        "avg_free_bikes",
    )


def top_history(
    records: DataFrame,
    t0: dt.datetime,
    t1: dt.datetime,
    column: str = "free_bikes",
    step_seconds: float = 300.0,
    span: Span = Span(seconds=420),
    n: int = 5,
) -> DataFrame:
    """The top-``n`` names by summed ``column`` at every refresh instant.

    Per-instant sums are partial aggregates; the ranking window is limited to
    ``n`` rows per instant before its shuffle.
    """
    expanded = assign_instants(records.where(F.col("name").isNotNull()), t0, t1, step_seconds, span)
    sums = expanded.groupBy("k", "name").agg(zero_if_null(F.sum(column)).alias("total"))
    rank = F.row_number().over(Window.partitionBy("k").orderBy(F.col("total").desc(), F.col("name").asc()))
    return (
        sums.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select(_instant_of(F.col("k"), t0, step_seconds).alias("as_of"), F.col("rank").cast("int"), "name", "total")
    )


def latest_intervals(
    records: DataFrame,
    key: str,
    columns: list[str],
    t0: dt.datetime,
    t1: dt.datetime,
    step_seconds: float,
    span: Span,
    ts: str = "timestamp",
    tie: str = "seq",
) -> DataFrame:
    """Each state of every entity with the refresh instants at which it is the newest: ``first_k, last_k, shown_from, shown_until, key, tie, ts, *columns``.

    A record is the entity's state from the first instant at or after its
    time until the entity's next record, while it stays within ``span`` of
    the instant. Records are first reduced to the newest one per entity and
    instant bucket (a partial aggregate, so a hot entity is pre-reduced in
    every task); each of these then lasts until the entity's next one. There is
    one row per state, however many refreshes show it.
    """
    n = refresh_count(t0, t1, step_seconds)
    step = float(int(round(step_seconds * MICROS_PER_SECOND)))
    t0_us = epoch_micros(to_datetime(t0))
    offset = F.unix_micros(F.col(ts)) - F.lit(t0_us)
    bucket = F.greatest(F.ceil(offset / F.lit(step)), F.lit(0)).cast("bigint")
    earliest = range_start(F.timestamp_micros(F.lit(t0_us)), span)
    carried = [c for c in columns if c not in (key, ts, tie)]
    newest = (
        records.where(F.col(key).isNotNull() & (F.col(ts) >= earliest) & (bucket <= F.lit(n - 1)))
        .withColumn("_b", bucket)
        .groupBy(key, "_b")
        .agg(F.max(F.struct(F.col(ts).alias(ts), F.col(tie).alias(tie), *[F.col(c) for c in carried])).alias("_r"))
    )
    following = F.lead("_b").over(Window.partitionBy(key).orderBy("_b"))
    spans = newest.withColumn("_end", F.coalesce(following, F.lit(n)) - 1)
    shown = lambda k: in_range(F.col(f"_r.{ts}"), _instant_of(k, t0, step_seconds), span)

    def further(k: Column, jump: Column) -> Column:
        return F.when((k + jump <= F.col("_end")) & shown(k + jump), k + jump).otherwise(k)

    # A state that leaves the range before the next one comes: its last instant is found by halving the jumps.
    jumps = F.array(*[F.lit(1 << bit).cast("bigint") for bit in reversed(range(n.bit_length()))])
    last = F.when(shown(F.col("_end")), F.col("_end")).otherwise(F.aggregate(jumps, F.col("_b"), further))
    return spans.where(shown(F.col("_b"))).withColumn("last_k", last).select(
        F.col("_b").alias("first_k"),
        "last_k",
        _instant_of(F.col("_b"), t0, step_seconds).alias("shown_from"),
        _instant_of(F.col("last_k"), t0, step_seconds).alias("shown_until"),
        key,
        *[F.col(f"_r.{c}").alias(c) for c in (tie, ts, *carried)],
    )


def latest_at_instants(
    records: DataFrame,
    key: str,
    columns: list[str],
    t0: dt.datetime,
    t1: dt.datetime,
    step_seconds: float,
    span: Span,
    ts: str = "timestamp",
    tie: str = "seq",
) -> DataFrame:
    """The newest record of every entity at every refresh instant: ``k, as_of, key, tie, ts, *columns``."""
    states = latest_intervals(records, key, columns, t0, t1, step_seconds, span, ts, tie)
    at = states.withColumn("k", F.explode(F.sequence("first_k", "last_k"))).withColumn("as_of", _instant_of(F.col("k"), t0, step_seconds))
    return at.select("k", "as_of", *states.columns[4:])
