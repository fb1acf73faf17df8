"""Play sessions that are reported once, when no event can join them any more.

An event may be loaded up to ``LATE_SECONDS`` after it happened; later ones are
set aside.  So a session is over once the load time has passed its end by that
time and the idle gap.  Between batches only open sessions are kept, a row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.sessions import sessionize
from playtrail.sinks.stored_tables import State
from playtrail.streaming.batches import StreamTables
from playtrail.tables import RAW_SCHEMA

SESSION_SCHEMA = "user_login string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
GAP_SECONDS = 1800
LATE_SECONDS = 86_400


def merge_sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join parts of sessions that lie less than the gap apart.

    A gamer's parts are windowed together: there is at most one for each gap
    of time, however many events they hold.
    """
    start, end = epoch_micros_ntz("session_start"), epoch_micros_ntz("session_end")
    by_time = Window.partitionBy("user_login").orderBy("session_start", "session_end")
    reached = F.max(end).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (start - reached >= gap_seconds * 1_000_000), 1).otherwise(0)
    return parts.withColumn("begins", begins) \
        .withColumn("number", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("user_login", "number").agg(F.min("session_start").alias("session_start"),
                                             F.max("session_end").alias("session_end"), F.sum("events").alias("events")) \
        .drop("number")


def report_closed_sessions(spark: SparkSession, raw: DataFrame, root: str, gap_seconds: int = GAP_SECONDS,
                           late_seconds: int = LATE_SECONDS, **trigger) -> tuple[StreamTables, object]:
    """Start reporting sessions from a stream of raw rows in order of load time.

    Returns the tables under ``root`` and the query.  ``reports`` gains the
    sessions that each batch closes and never changes otherwise; ``late_rows``
    holds the rows that came too late to count; ``open`` is the state.
    """
    tables = StreamTables(spark, root, ["reports", "open", "late_rows"])

    def step(batch: DataFrame, seen: State) -> tuple[list, list]:
        delay = F.unix_micros("load_ltz") - epoch_micros_ntz("datetime_iso8601")
        late = F.col("user_login").isNotNull() & F.coalesce(delay > late_seconds * 1_000_000, F.lit(False))
        loaded = batch.agg(F.unix_micros(F.max("load_ltz")).alias("m")).first().m
        if loaded is None:
            return [], []
        new = sessionize(batch.where(~late), "user_login", "datetime_iso8601", gap_seconds)
        sessions = merge_sessions(tables["open"].read(SESSION_SCHEMA, seen).unionByName(new), gap_seconds).persist()
        try:
            over = epoch_micros_ntz("session_end") + (late_seconds + gap_seconds) * 1_000_000 <= loaded
            added = [(tables[name], tables[name].write(rows)) for name, rows in (
                ("reports", sessions.where(over)), ("open", sessions.where(~over)), ("late_rows", batch.where(late)))]
        finally:
            sessions.unpersist()
        return added, [f for f in seen.folders if f[0] == "open"]

    return tables, tables.start(raw, step, **trigger)


def late_rows(tables: StreamTables) -> DataFrame:
    return tables["late_rows"].read(RAW_SCHEMA)
