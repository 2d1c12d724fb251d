"""Reports over the feeds: the quality of what the sources send, and how well stations serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions.time import to_datetime, utc_date
from cityflow.operators.forecast import forecast_readings
from cityflow.operators.layers import latest_counters, latest_stations
from cityflow.operators.nearest import nearest_place
from cityflow.operators.transport import level_out
from cityflow.plans.catalog import records
from cityflow.plans.feeds import FEEDS
from cityflow.sources.messages import from_micros, read_messages

# What a reject reason says, and the rule that it stands for.
RULES = {
    "json": "^not a JSON object",
    "key": "^missing key|is not an object$",
    "number": "an integer$",
    "time": "instant$",
    "coordinates": "",
}
HOUR = 3_600_000_000
# Weekdays and hours are those of the city's standard time.
OFFSET_HOURS = 1


def _rule(reason: Column) -> Column:
    return F.coalesce(*[F.when(reason.rlike(pattern), F.lit(rule)) for rule, pattern in RULES.items()])


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per feed, UTC day and first failed rule, beside all messages of that feed and day."""
    out = None
    for feed, spec in FEEDS.items():
        counts = (
            spec.parse(read_messages(spark, data_dir, feed))
            .groupBy(utc_date(F.col("ingest_ts")).alias("day"), _rule(F.col("reason")).alias("rule"))
            .agg(F.count(F.lit(1)).alias("rejected"))
            .withColumn("messages", F.sum("rejected").over(Window.partitionBy("day")))
            .where("rule IS NOT NULL")
            .select(F.lit(feed).alias("feed"), "day", "rule", "rejected", "messages")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def availability_by_hour(readings: DataFrame) -> DataFrame:
    """How long each station was observed, without bikes and without free docks, by weekday and hour.

    A reading holds until the station's next one, by the source's time; of several
    at one instant the one with the greatest ``seq`` counts. Readings are put in order
    within each day, and a day's last one ends with the first of the next day that
    has any, so a station's whole history never meets in one task.
    """
    us = F.unix_micros("modified")
    known = (
        readings.where("id IS NOT NULL AND empty_slots IS NOT NULL AND free_bikes IS NOT NULL AND modified IS NOT NULL")
        .groupBy("id", us.alias("start"))
        .agg(F.max(F.struct("seq", "empty_slots", "free_bikes")).alias("r"))
        .withColumn("day", F.floor(F.col("start") / (24 * HOUR)))
    )
    days = known.groupBy("id", "day").agg(F.min("start").alias("first"))
    days = days.select("id", "day", F.lead("first").over(Window.partitionBy("id").orderBy("day")).alias("next_day"))
    following = F.lead("start").over(Window.partitionBy("id", "day").orderBy("start"))
    held = known.withColumn("following", following).join(days, ["id", "day"]).withColumn("end", F.coalesce("following", "next_day"))
    shift = OFFSET_HOURS * HOUR
    local = held.where("end IS NOT NULL").select("id", "r", (F.col("start") + shift).alias("start"), (F.col("end") + shift).alias("end"))
    # Whole weeks add the same to every hour of the week; what is left of a period has fewer hours than a week.
    week = 168 * HOUR
    weeks = F.floor((F.col("end") - F.col("start")) / week)
    every = local.where(weeks > 0).select("r", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(167).cast("long"))).alias("h"), (weeks * HOUR).alias("part"))
    left = local.withColumn("end", F.col("end") - weeks * week).where("end > start")
    first, last = F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR)
    part = F.least("end", (F.col("h") + 1) * HOUR) - F.greatest("start", F.col("h") * HOUR)
    hours = left.select("*", F.explode(F.sequence(first, last)).alias("h")).select("r", "id", "h", part.alias("part")).unionByName(every)
    seconds = lambda which: (F.coalesce(F.sum(F.when(which, F.col("part"))), F.lit(0)) / 1_000_000).cast("double")
    return hours.groupBy(
        "id",
        # The first of January 1970 was a Thursday.
        (F.pmod(F.floor(F.col("h") / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.pmod("h", F.lit(24)).cast("int").alias("hour"),
    ).agg(
        seconds(F.lit(True)).alias("observed_s"),
        seconds(F.col("r.free_bikes") == 0).alias("no_bikes_s"),
        seconds(F.col("r.empty_slots") == 0).alias("no_docks_s"),
    )


def station_availability_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each station had no bikes or no free docks, by weekday and hour."""
    return availability_by_hour(records(spark, data_dir, "stations"))


def counter_readings(counters: DataFrame) -> DataFrame:
    """Each counter's readings, by the source's time: of several at one instant the one with the greatest ``seq``."""
    return counters.groupBy("punto_medida", "modified").agg(F.max(F.struct("seq", "intensidad")).alias("r")).select(
        "punto_medida", "modified", "r.intensidad"
    )


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each bicycle counter is, and how far away its nearest bike-share station lies, to find places for new stations."""
    counters = records(spark, data_dir, "counters")
    places = latest_counters(counters).select("punto_medida", "lon", "lat")
    busy = counter_readings(counters).groupBy("punto_medida").agg(F.count(F.lit(1)).alias("readings"), F.avg("intensidad").alias("cyclists"))
    stations = latest_stations(records(spark, data_dir, "stations")).select(F.col("id").alias("station_id"), "lon", "lat")
    near = nearest_place(places, "punto_medida", stations, "station_id")
    return places.join(busy, "punto_medida").join(near, "punto_medida", "left").select(
        "punto_medida", "lon", "lat", "readings", "cyclists", "station_id", "metres"
    )


def outages(readings: DataFrame, shows: Column, docks: Column) -> DataFrame:
    """``(id, began, ended, docks)``: the longest unbroken runs of each station's readings for which ``shows`` holds.

    A run ends at the first later reading for which it doesn't; ``ended`` is null if there is none. ``docks`` is the greatest in the run.
    Readings are put in order within each day, and a day's runs join those of the next day that has any readings, so a
    station's whole history never meets in one task. Readings for which ``shows`` is null are skipped.
    """
    known = readings.select("id", F.col("modified").alias("at"), shows.alias("shows"), docks.alias("docks")).where("shows IS NOT NULL")
    known = known.withColumn("day", utc_date(F.col("at")))
    in_day = Window.partitionBy("id", "day").orderBy("at")
    changed = known.withColumn("new", F.coalesce(F.col("shows") != F.lag("shows").over(in_day), F.lit(True)).cast("int"))
    runs = changed.withColumn("run", F.sum("new").over(in_day)).groupBy("id", "day", "run", "shows").agg(F.min("at").alias("began"), F.max("docks").alias("docks"))
    # From here on a station has one row per day and change.
    over_days = Window.partitionBy("id").orderBy("began")
    joined = runs.withColumn("new", F.coalesce(F.col("shows") != F.lag("shows").over(over_days), F.lit(True)).cast("int"))
    whole = joined.withColumn("run", F.sum("new").over(over_days)).groupBy("id", "run", "shows").agg(F.min("began").alias("began"), F.max("docks").alias("docks"))
    return whole.withColumn("ended", F.lead("began").over(over_days)).where("shows").select("id", "began", "ended", "docks")


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a station was closed, or had fewer bikes and free docks than it has docks."""
    stations = records(spark, data_dir, "stations").where("id IS NOT NULL AND modified IS NOT NULL")
    fields = ["empty_slots", "free_bikes", "status", "slots"]
    readings = stations.groupBy("id", "modified").agg(F.max(F.struct("seq", *fields)).alias("r")).select("id", "modified", "r.*")
    missing = F.col("slots") - F.col("empty_slots") - F.col("free_bikes")
    closed = outages(readings, F.col("status") == "CLOSED", F.lit(None).cast("long"))
    broken = outages(readings, missing > 0, missing)
    return closed.withColumn("fault", F.lit("closed")).unionByName(broken.withColumn("fault", F.lit("docks"))).select("id", "fault", "began", "ended", "docks")


def plan_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bicycles to move between stations now, so that each has its fair share of bikes and free docks, over a short total distance."""
    stations = latest_stations(records(spark, data_dir, "stations")).where("empty_slots >= 0 AND free_bikes >= 0")
    places = stations.select("id", "lon", "lat", F.col("free_bikes").alias("units"), (F.col("empty_slots") + F.col("free_bikes")).alias("room"))
    return level_out(places).select("from_id", "to_id", F.col("n").alias("bikes"), "metres")


def forecast_station_bikes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each station's expected free bikes and free docks for every hour of the coming day.

    ``as_of`` defaults to 24 hours before the newest stored time stamp.
    """
    stations = records(spark, data_dir, "stations")
    if as_of is None:
        newest = stations.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
        as_of = from_micros(newest - 24 * HOUR)
    counts = ("free_bikes", "empty_slots")
    readings = stations.where("id IS NOT NULL AND modified IS NOT NULL AND free_bikes IS NOT NULL AND empty_slots IS NOT NULL")
    return forecast_readings(readings, to_datetime(as_of), counts)
