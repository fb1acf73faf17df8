"""Gap-based sessions without putting any one user's history in one task.

A new session starts at an event whose previous event (same user, by time)
is at least ``gap`` earlier, or that has none.  A plain window over the
user would hold every event of a hot account in one task, so events are
windowed per (user, time chunk) instead.  A small per-chunk summary - one
row per user and active chunk, bounded by the time span rather than the
event count - carries the previous event time and the open session start
across chunk boundaries.  Both windows and both summary joins use the same
(user, chunk) partitioning, so the events shuffle once for them, and the
final per-session aggregate is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz

SESSION_SCHEMA_COLUMNS = ["user", "session_start", "session_end", "events"]


def with_previous_time(events: DataFrame, user_col: str, time_col: str,
                       chunk_seconds: int = 3600) -> DataFrame:
    """Add ``_us`` (event time in epoch microseconds), ``_c`` (its chunk) and ``_prev``.

    ``_prev`` is the user's previous event time in microseconds (NULL for the
    first event; equal for repeated times), found per (user, chunk) with the
    chunk summary supplying it across chunk boundaries.  Rows with a NULL
    user or time are dropped; the user column is renamed ``_u``.
    """
    chunk = chunk_seconds * 1_000_000
    u, t = F.col(user_col), F.col(time_col)
    e = events.where(u.isNotNull() & t.isNotNull()).withColumnRenamed(user_col, "_u") \
        .withColumnRenamed(time_col, "_t")
    e = e.withColumn("_us", epoch_micros_ntz("_t")).withColumn("_c", F.floor(F.col("_us") / F.lit(chunk)))
    in_chunk = Window.partitionBy("_u", "_c").orderBy("_us")
    by_user = Window.partitionBy("_u").orderBy("_c")
    e = e.withColumn("_prev", F.lag("_us").over(in_chunk))
    last_in_chunk = e.groupBy("_u", "_c").agg(F.max("_us").alias("_last")) \
        .withColumn("_prev_last", F.lag("_last").over(by_user)).drop("_last")
    return e.join(last_in_chunk, ["_u", "_c"]) \
        .withColumn("_prev", F.coalesce("_prev", "_prev_last")).drop("_prev_last")


def sessionize(events: DataFrame, user_col: str, time_col: str, gap_seconds: int = 1800,
               chunk_seconds: int = 3600, squared_gaps: bool = False,
               extra: dict[str, Column] | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: ``user_col``, session_start, session_end, events.

    Rows with a NULL user or time are ignored; repeated rows count.  With
    ``squared_gaps`` a column of that name adds up the squared seconds between
    the session's events, from which their regularity follows.  ``extra``
    names further aggregates over the session's events, which may use the
    event ``columns`` listed.
    """
    gap = gap_seconds * 1_000_000
    e = with_previous_time(events.select(user_col, time_col, *columns), user_col, time_col, chunk_seconds)
    in_chunk = Window.partitionBy("_u", "_c").orderBy("_us")
    before = Window.partitionBy("_u").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("_prev").isNull() | ((F.col("_us") - F.col("_prev")) >= F.lit(gap))
    e = e.withColumn("_start", F.when(starts, F.col("_us")))
    # Starts only grow with time, so the open session is the greatest start so
    # far; a RANGE frame gives rows with equal times the same answer whatever
    # order the sort left them in.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_open", F.max("_start").over(running))
    open_at_end = e.groupBy("_u", "_c").agg(F.max("_start").alias("_chunk_start")) \
        .withColumn("_carry", F.max("_chunk_start").over(before)).drop("_chunk_start")
    e = e.join(open_at_end, ["_u", "_c"]) \
        .withColumn("_session", F.coalesce("_open", "_carry"))
    aggs = [F.min("_t").alias("session_start"), F.max("_t").alias("session_end"), F.count(F.lit(1)).alias("events")]
    if squared_gaps:
        gap_seconds_before = F.when(~starts, (F.col("_us") - F.col("_prev")) / F.lit(1_000_000.0))
        aggs.append(F.coalesce(F.sum(F.pow(gap_seconds_before, F.lit(2))), F.lit(0.0)).alias("squared_gaps"))
    aggs += [column.alias(name) for name, column in (extra or {}).items()]
    return e.groupBy("_u", "_session").agg(*aggs).withColumnRenamed("_u", user_col).drop("_session")


def session_seconds(sessions: DataFrame) -> DataFrame:
    """Add ``seconds``: session_end minus session_start, with microsecond fractions."""
    d = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    return sessions.withColumn("seconds", d / F.lit(1_000_000.0))
