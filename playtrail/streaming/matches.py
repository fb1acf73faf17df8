"""Match starts paired with their ends while both stream in, in any order.

An end belongs to the gamer's latest start before it.  A pair therefore depends
only on what happened between the start and ``max_seconds`` later.  Starts and
ends are kept by date.  A batch pairs again just those starts that a new event
may concern, reading the dates around its events, and appends what it found.
The last finding about a start counts, so late events are never left out.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.broadcast import broadcast_if_small
from playtrail.sinks.stored_tables import State
from playtrail.streaming.batches import StreamTables

MAX_SECONDS = 7200
STARTED, ENDED = "match_start", "match_end"
EVENT_SCHEMA = "user_login string, at timestamp_ntz, starts boolean, day date"
FOUND_SCHEMA = "user_login string, started_at timestamp_ntz, ended_at timestamp_ntz, batch bigint"


def match_events(raw: DataFrame) -> DataFrame:
    """Distinct starts and ends of matches."""
    return raw.where(F.col("user_event").isin(STARTED, ENDED) & F.col("user_login").isNotNull()
                     & F.col("datetime_iso8601").isNotNull()) \
        .select("user_login", F.col("datetime_iso8601").alias("at"), (F.col("user_event") == STARTED).alias("starts"),
                F.to_date("datetime_iso8601").alias("day")).distinct()


def pair_matches(events: DataFrame, max_seconds: int = MAX_SECONDS, wanted: Column | None = None) -> DataFrame:
    """``user_login, started_at, ended_at`` of every start; ``ended_at`` is NULL without an end in time.

    ``wanted`` limits the result to starts with an event, from the start itself
    to ``max_seconds`` later, for which it holds.  Events are windowed per gamer
    and stretch of time, and each also stands in the stretch before its own, so
    that no gamer's whole history meets in one task.
    """
    reach = max_seconds * 1_000_000
    placed = events.withColumn("us", epoch_micros_ntz("at")).withColumn("own", F.floor(F.col("us") / F.lit(reach))) \
        .withColumn("wanted", F.lit(True) if wanted is None else wanted) \
        .withColumn("stretch", F.explode(F.array("own", F.col("own") - 1)))
    by_time = Window.partitionBy("user_login", "stretch").orderBy("us")
    after = by_time.rangeBetween(1, reach)
    end, following = F.min(F.when(~F.col("starts"), F.col("at"))).over(after), F.min(F.when(F.col("starts"), F.col("at"))).over(after)
    found = placed.withColumn("end", end).withColumn("following", following) \
        .withColumn("wanted", F.max("wanted").over(by_time.rangeBetween(0, reach)))
    in_time = F.col("following").isNull() | (F.col("end") <= F.col("following"))
    return found.where(F.col("starts") & F.col("wanted") & (F.col("own") == F.col("stretch"))) \
        .select("user_login", F.col("at").alias("started_at"), F.when(in_time, F.col("end")).alias("ended_at"))


def follow_matches(spark: SparkSession, raw: DataFrame, root: str, max_seconds: int = MAX_SECONDS,
                   **trigger) -> tuple[StreamTables, object]:
    """Start pairing matches from a stream of raw rows; returns the tables under ``root`` and the query."""
    tables = StreamTables(spark, root, ["events", "found"])
    days = range(-1 - max_seconds // 86_400, 2 + max_seconds // 86_400)

    def step(batch: DataFrame, seen: State) -> tuple[list, list]:
        new = match_events(batch).persist()
        try:
            dates = {r.day + timedelta(d) for r in new.select("day").distinct().collect() for d in days}
            if not dates:
                return [], []
            gamers = broadcast_if_small(new.select("user_login").distinct())
            known = tables["events"].read(EVENT_SCHEMA, seen).where(F.col("day").isin(list(dates))) \
                .join(gamers, "user_login", "left_semi")
            every = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))) \
                .groupBy("user_login", "at", "starts").agg(F.min("new").alias("new"))
            pairs = pair_matches(every, max_seconds, F.col("new")).withColumn("batch", F.lit(seen.number).cast("bigint"))
            return [(tables["found"], tables["found"].write(pairs)),
                    (tables["events"], tables["events"].write(new, partition_by=["day"]))], []
        finally:
            new.unpersist()

    return tables, tables.start(raw, step, **trigger)


def current_matches(tables: StreamTables) -> DataFrame:
    """Every start so far with its end and how long the match took."""
    last = F.max_by("ended_at", "batch").alias("ended_at")
    return tables["found"].read(FOUND_SCHEMA).groupBy("user_login", "started_at").agg(last) \
        .withColumn("duration_seconds", F.timestamp_diff("MICROSECOND", "started_at", "ended_at") / F.lit(1_000_000.0))
