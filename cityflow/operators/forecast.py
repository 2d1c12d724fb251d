"""Forecast station readings for the hours after an instant, by the plain forecast that did best the day before.

For every station and hour there are several forecasts: its mean so far, its median, its mean at that hour of the
day, and its newest reading. All of them are made for the last known day, too, from what was known before it. Of
each quantity, the forecast with the least absolute error on that day is used.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.time import instant

HOURS = 24
METHODS = ("mean", "median", "by_hour", "newest")


def _hour_of_day(at) -> F.Column:
    return F.pmod(F.floor(F.unix_seconds(at) / 3600), F.lit(24))


def _forecasts(known: DataFrame, after: datetime, columns: tuple[str, ...]) -> DataFrame:
    """``id``, ``start`` and a struct of all methods' forecasts for each column, from readings stamped up to ``after``."""
    known = known.where(F.col("timestamp") <= instant(after))
    newest = F.max(F.struct("modified", "seq", *columns))
    plain = known.groupBy("id").agg(
        newest.alias("newest"),
        *[F.avg(c).alias(f"mean_{c}") for c in columns],
        *[F.percentile_approx(c, 0.5).cast("double").alias(f"median_{c}") for c in columns],
    )
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.timestamp_micros(F.unix_micros(instant(after)) + h.cast("long") * 3_600_000_000)))
    ahead = plain.select("*", hours.alias("start")).withColumn("hour", _hour_of_day(F.timestamp_micros(F.unix_micros("start") + 1_800_000_000)))
    by_hour = known.groupBy("id", _hour_of_day(F.col("modified")).alias("hour")).agg(*[F.avg(c).alias(f"hour_{c}") for c in columns])
    every = lambda c: F.struct(
        F.col(f"mean_{c}").alias("mean"), F.col(f"median_{c}").alias("median"),
        F.coalesce(f"hour_{c}", f"mean_{c}").alias("by_hour"), F.col(f"newest.{c}").cast("double").alias("newest"),
    )
    return ahead.join(by_hour, ["id", "hour"], "left").select("id", "start", *[every(c).alias(c) for c in columns])


def forecast_readings(readings: DataFrame, after: datetime, columns: tuple[str, ...]) -> DataFrame:
    """``id``, ``start`` and the expected ``columns`` for each of the 24 hours from ``after`` on.

    ``readings`` has ``id``, ``seq``, ``timestamp``, ``modified`` and the columns, none of them null. Forecasts are never negative. Redelivered readings count once, and readings stamped
    later than ``after`` have no influence. A station without earlier readings gets no rows.
    """
    fields = ["timestamp", "modified", *columns]
    known = readings.where(F.col("timestamp") <= instant(after)).groupBy("id", "seq").agg(*[F.first(c).alias(c) for c in fields])
    day_before = after - timedelta(hours=HOURS)
    tried = _forecasts(known, day_before, columns).select("id", "start", *[F.col(c).alias(f"tried_{c}") for c in columns])
    passed = F.floor((F.unix_micros("modified") - F.unix_micros(instant(day_before))) / 3_600_000_000) * 3_600_000_000
    seen = known.where(F.col("timestamp") > instant(day_before)).withColumn("start", F.timestamp_micros(F.unix_micros(instant(day_before)) + passed))
    errors = seen.join(tried, ["id", "start"]).agg(*[F.sum(F.abs(F.col(c) - F.col(f"tried_{c}.{m}"))).alias(f"{c}_{m}") for c in columns for m in METHODS]).first()
    best = {c: min(METHODS, key=lambda m: errors[f"{c}_{m}"] or 0.0) for c in columns}
    return _forecasts(known, after, columns).select("id", "start", *[F.greatest(F.col(f"{c}.{best[c]}"), F.lit(0.0)).alias(c) for c in columns])
