"""When to reach gamers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz, utc_instant
from playtrail.tables import read_table

SEND_DATE = date(2024, 3, 31)


def favourite_hours(published: DataFrame) -> DataFrame:
    """Per gamer the time zone of the last event and the local hour with most events, the earliest of several."""
    hours = [f"h{h}" for h in range(24)]
    by_zone = published.where("gamer_name IS NOT NULL AND game_event_utc IS NOT NULL") \
        .groupBy("gamer_name", "gamer_ltz_name").agg(
            (-F.max(epoch_micros_ntz("game_event_utc"))).alias("before"),
            *[F.count_if(F.hour("game_event_ltz") == i).alias(h) for i, h in enumerate(hours)])
    totals = by_zone.groupBy("gamer_name").agg(
        F.min(F.struct("before", "gamer_ltz_name")).alias("last"), F.array(*[F.sum(h) for h in hours]).alias("events"))
    most = F.array_position("events", F.array_max("events")) - 1
    return totals.select("gamer_name", F.col("last.gamer_ltz_name").alias("timezone"), most.cast("int").alias("send_hour"))


def offer_send_schedule(spark: SparkSession, data_dir: str, send_date: date = SEND_DATE) -> DataFrame:
    """The instant at which each gamer's favourite local hour begins on a day, also when clocks change on it."""
    local = F.timestamp_add("HOUR", F.col("send_hour"), F.lit(send_date).cast("timestamp_ntz"))
    return favourite_hours(read_table(spark, data_dir, "events_enhanced")) \
        .withColumn("send_at", F.timestamp_micros(epoch_micros_ntz(utc_instant(local, "timezone"))))
