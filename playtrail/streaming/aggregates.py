"""Running aggregates over the raw table as it streams in.

Neither job sets a watermark: no row is ever dropped for lateness, however
old its event time.  State therefore keeps every (hour, event name) group
and every gamer's sessions; it lives in the query's checkpoint (the state
store), so a restart resumes without losing or double-counting rows.  Each
micro-batch's complete result replaces the output table atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.sinks.stored_tables import StoredTable
from playtrail.tables import RAW_SCHEMA


def raw_stream(spark: SparkSession, folder: str, file_glob: str = "*",
               files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw-table rows from Parquet files under ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def hourly_event_counts(raw: DataFrame) -> DataFrame:
    """Rows per tumbling event-time hour and event name (NULL names grouped together)."""
    return raw.where(F.col("datetime_iso8601").isNotNull()) \
        .groupBy(F.window("datetime_iso8601", "1 hour").alias("w"), "user_event") \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "user_event", "events")


def session_windows(raw: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Gamer sessions: events less than the gap apart share a session; end = last event + gap.

    Spark joins events exactly one gap apart, so its windows are a microsecond
    shorter, and their end is moved back.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    return raw.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull()) \
        .groupBy("user_login", F.session_window("datetime_iso8601", gap).alias("w")) \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select("user_login", F.col("w.start").alias("window_start"),
                (F.col("w.end") + F.expr("INTERVAL '0.000001' SECOND")).alias("window_end"), "events")


def run_complete(agg: DataFrame, out: StoredTable, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None):
    """Run a complete-mode aggregate whose every batch replaces ``out``."""
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: out.replace(df))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
