"""Reports over play sessions: what players reach in them, and how many are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.sessions import sessionize
from playtrail.plans.behaviour import GAMER_SESSIONS_SQL, SESSION_GAP_SECONDS, gamer_session_table
from playtrail.plans.enrichment import ENRICHED_EVENTS_SQL, enrich
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.tables import read_table

FUNNEL_EVENTS = ["match_start", "match_end", "purchase"]
FUNNEL_SCHEMA = ("user_login string, session_start timestamp_ntz, tod_name string, match_start boolean, "
                 "match_end boolean, purchase boolean")
# Open sessions are counted per span of this length, so that no task holds a whole day.
SPAN_MICROS = 600 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000


def session_steps(raw: DataFrame, geo: DataFrame, hour_labels: DataFrame) -> DataFrame:
    """Per session: the local part of day it began in, and which of ``FUNNEL_EVENTS`` it reached.

    Enriched rows join the events they come from.  They repeat times that are
    already there, so the sessions stay the same.
    """
    login, time = "user_login", "datetime_iso8601"
    place = F.struct("game_event_utc", "game_event_ltz", "tod_name")
    placed = enrich(raw, geo, hour_labels).select(
        F.col("gamer_name").alias(login), F.col("game_event_utc").alias(time), place.alias("place"))
    events = raw.select(login, time, "user_event").unionByName(placed, allowMissingColumns=True)
    reached = {e: F.coalesce(F.bool_or(F.col("user_event") == e), F.lit(False)) for e in FUNNEL_EVENTS}
    sessions = sessionize(events, login, time, SESSION_GAP_SECONDS, columns=("user_event", "place"),
                          extra=reached | {"first_place": F.min("place")})
    return sessions.select(login, "session_start", F.col("first_place.tod_name").alias("tod_name"), *FUNNEL_EVENTS)


def funnel(steps: DataFrame) -> DataFrame:
    """Per local part of day, all sessions and those that reached each event."""
    return steps.groupBy("tod_name").agg(F.count("*").alias("sessions"), *[F.count_if(e).alias(e) for e in FUNNEL_EVENTS])


def daily_peaks(sessions: DataFrame) -> DataFrame:
    """Per UTC date, the most sessions open at one instant and the first instant with that many.

    Both ends of a session count as open.  Each session is cut at the borders
    of fixed spans, so that every span is counted on its own.
    """
    start, end = epoch_micros_ntz("session_start"), epoch_micros_ntz("session_end")
    spans = F.sequence(F.floor(start / SPAN_MICROS), F.floor(end / SPAN_MICROS))
    parts = sessions.select(start.alias("start"), end.alias("end"), F.explode(spans).alias("span"))
    opened = parts.select("span", F.greatest("start", F.col("span") * SPAN_MICROS).alias("at"), F.lit(1).alias("change"))
    closed = parts.select("span", (F.col("end") + 1).alias("at"), F.lit(-1).alias("change")) \
        .where(F.col("at") < (F.col("span") + 1) * SPAN_MICROS)
    changes = opened.union(closed).groupBy("span", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("span").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select("at", F.sum("change").over(so_far).alias("open"))
    peak = F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    days = levels.groupBy(F.floor(F.col("at") / DAY_MICROS).cast("int").alias("day")).agg(peak)
    at = F.timestamp_add("MICROSECOND", -F.col("peak.before"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return days.select(F.date_from_unix_date("day").alias("event_date"), F.col("peak.open").alias("peak_sessions"),
                       at.alias("peak_at"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps reached per session; the funnel by local part of day is written beside them."""
    base = run_dir(spark, "session_funnel")
    tables = [read_table(spark, data_dir, name) for name in ("raw_logs", "geo_ranges", "hour_labels")]
    steps = StoredTable(spark, f"{base}/sessions")
    steps.replace(session_steps(*tables))
    StoredTable(spark, f"{base}/funnel").replace(funnel(steps.read(FUNNEL_SCHEMA)))
    return steps.read(FUNNEL_SCHEMA)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of open sessions of each UTC date, and when it was first reached."""
    return daily_peaks(gamer_session_table(read_table(spark, data_dir, "raw_logs")))


# -- DuckDB statements of the same results, used by the tests -------------------

SESSION_FUNNEL_SQL = f"""
WITH s AS ({GAMER_SESSIONS_SQL}),
steps AS (
  SELECT s.user_login, s.session_start, coalesce(bool_or(r.user_event = 'match_start'), false) AS match_start,
         coalesce(bool_or(r.user_event = 'match_end'), false) AS match_end,
         coalesce(bool_or(r.user_event = 'purchase'), false) AS purchase
  FROM s JOIN raw_logs r ON r.user_login = s.user_login AND r.datetime_iso8601 BETWEEN s.session_start AND s.session_end
  GROUP BY ALL),
places AS (
  SELECT s.user_login, s.session_start, e.tod_name,
         row_number() OVER (PARTITION BY s.user_login, s.session_start ORDER BY e.game_event_utc, e.game_event_ltz) AS n
  FROM s JOIN ({ENRICHED_EVENTS_SQL}) e
    ON e.gamer_name = s.user_login AND e.game_event_utc BETWEEN s.session_start AND s.session_end)
SELECT t.user_login, t.session_start, p.tod_name, t.match_start, t.match_end, t.purchase
FROM steps t LEFT JOIN places p ON p.n = 1 AND p.user_login = t.user_login AND p.session_start = t.session_start
"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({GAMER_SESSIONS_SQL}),
d AS (SELECT session_start, session_end,
             unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS midnight FROM s),
t AS (SELECT DISTINCT greatest(session_start, midnight) AS moment FROM d),
n AS (SELECT t.moment, count(*) AS open FROM t JOIN s ON t.moment BETWEEN s.session_start AND s.session_end GROUP BY t.moment)
SELECT CAST(moment AS DATE) AS event_date, max(open) AS peak_sessions, arg_min(moment, (-open, moment)) AS peak_at FROM n GROUP BY 1
"""
