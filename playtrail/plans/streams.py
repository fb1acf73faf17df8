"""Runners for the streaming jobs over a folder of named tables.

Each runner streams the named table's file from the folder with an
``availableNow`` trigger (process everything there, then stop), so the same
query code serves a scheduled catch-up run and, with a processing-time
trigger, a long-running service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans.loading import backfill
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.sources.landing import landing_file_names, read_landing_files, stream_landing_files
from playtrail.streaming import aggregates as ag
from playtrail.streaming import ingest as ig
from playtrail.streaming.closed_sessions import SESSION_SCHEMA, report_closed_sessions
from playtrail.streaming.matches import MAX_SECONDS, current_matches, follow_matches
from playtrail.tables import RAW_SCHEMA


def _stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name filter that stream a table stored as a folder or as a single file.

    Spark streams folders only, so a single file is picked from its parent.
    """
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (f"{folder}/{file}", "*") if status.isDirectory() else (folder, file)


def _ingest(spark: SparkSession, data_dir: str, drop_seen_events: bool) -> DataFrame:
    base = run_dir(spark, "ingest")
    d = data_dir.rstrip("/")
    tables = ig.open_tables(spark, f"{base}/tables", f"{d}/raw_logs.parquet", f"{d}/load_history.parquet", drop_seen_events)
    before = tables.raw.state().of(tables.raw)
    arrivals = ig.arrivals_stream(spark, *_stream_source(spark, d, "log_files"))
    ig.start_ingest(arrivals, tables, f"{base}/checkpoint", drop_seen_events).awaitTermination()
    return tables.raw.read(RAW_SCHEMA, folders=[f for f in tables.raw.state().of(tables.raw) if f not in before])


def continuous_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended by streaming the landed files into the raw table."""
    return _ingest(spark, data_dir, drop_seen_events=False)


def streaming_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended by the streaming load when events already seen are dropped."""
    return _ingest(spark, data_dir, drop_seen_events=True)


def bulk_load_folder(spark: SparkSession, location: str, root: str, consumer: str = "enrich_merge") -> DataFrame:
    """Load all files now under ``location`` into new tables under ``root``, and start the change feed after them."""
    return backfill(ig.open_tables(spark, f"{root}/tables"), read_landing_files(spark, location),
                    StoredTable(spark, f"{root}/feed_marks"), consumer, landing_file_names(spark, location))


def load_new_files(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Stream the files under ``location`` whose names the tables under ``root`` have not handled; return the raw table."""
    tables = ig.open_tables(spark, f"{root}/tables")
    ig.start_ingest(stream_landing_files(spark, location), tables, f"{root}/checkpoint").awaitTermination()
    return tables.raw.read(RAW_SCHEMA)


def _complete(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    base = run_dir(spark, name)
    out = StoredTable(spark, f"{base}/out")
    raw = ag.raw_stream(spark, *_stream_source(spark, data_dir, "raw_logs"))
    agg = build(raw)
    ag.run_complete(agg, out, f"{base}/checkpoint").awaitTermination()
    return out.read(agg.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "))


def hourly_event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event-time hour and event name, maintained as raw rows stream in."""
    return _complete(spark, data_dir, "hourly_counts", ag.hourly_event_counts)


def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamer session windows maintained as raw rows stream in."""
    return _complete(spark, data_dir, "stream_sessions", ag.session_windows)


def closed_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play sessions reported once each, when no event can join them any more."""
    raw = ag.raw_stream(spark, *_stream_source(spark, data_dir, "raw_logs"))
    tables, query = report_closed_sessions(spark, raw, run_dir(spark, "closed_sessions"))
    query.awaitTermination()
    return tables["reports"].read(SESSION_SCHEMA)


def match_durations(spark: SparkSession, data_dir: str, max_seconds: int = MAX_SECONDS) -> DataFrame:
    """Every match start with its end, as both stream in, and how long the match took."""
    raw = ag.raw_stream(spark, *_stream_source(spark, data_dir, "raw_logs"))
    tables, query = follow_matches(spark, raw, run_dir(spark, "matches"), max_seconds)
    query.awaitTermination()
    return current_matches(tables)


HOURLY_EVENT_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, datetime_iso8601) AS window_start,
       time_bucket(INTERVAL 1 HOUR, datetime_iso8601) + INTERVAL 1 HOUR AS window_end,
       user_event, count(*) AS events
FROM raw_logs WHERE datetime_iso8601 IS NOT NULL GROUP BY 1, 2, 3
"""


def _streaming_sessions_sql() -> str:
    from playtrail.plans.behaviour import GAMER_SESSIONS_SQL
    return f"""
SELECT user_login, session_start AS window_start, session_end + INTERVAL 1800 SECOND AS window_end, events
FROM ({GAMER_SESSIONS_SQL}) s
"""


STREAMING_SESSIONS_SQL = _streaming_sessions_sql()


def _closed_sessions_sql() -> str:
    from playtrail.plans.behaviour import GAMER_SESSIONS_SQL
    on_time = ("(SELECT * FROM raw_logs WHERE epoch_us(load_ltz) - epoch_us(datetime_iso8601) <= 86400000000)")
    return f"""
SELECT * FROM ({GAMER_SESSIONS_SQL.replace("raw_logs", on_time)}) s
WHERE epoch_us(session_end) + 88200000000 <= (SELECT epoch_us(max(load_ltz)) FROM raw_logs)
"""


CLOSED_SESSION_REPORTS_SQL = _closed_sessions_sql()

MATCH_DURATIONS_SQL = """
WITH e AS (SELECT DISTINCT user_login, datetime_iso8601 AS t, user_event FROM raw_logs
           WHERE user_event IN ('match_start', 'match_end') AND user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
s AS (SELECT user_login, t, lead(t) OVER (PARTITION BY user_login ORDER BY t) AS following FROM e WHERE user_event = 'match_start'),
p AS (SELECT s.user_login, s.t AS started_at, min(e.t) AS ended_at FROM s LEFT JOIN e ON e.user_login = s.user_login
        AND e.user_event = 'match_end' AND e.t > s.t AND e.t <= s.t + INTERVAL 7200 SECOND
        AND (s.following IS NULL OR e.t <= s.following) GROUP BY ALL)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds FROM p
"""
