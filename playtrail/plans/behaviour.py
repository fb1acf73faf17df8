"""Play sessions, retention, sketches and account linking over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.ip import is_valid_ipv4
from playtrail.operators.components import connected_components
from playtrail.operators.sessions import session_seconds, sessionize
from playtrail.tables import read_table

SESSION_GAP_SECONDS = 1800
QUANTILES = [0.5, 0.9, 0.99]
# Relative standard deviation of the distinct-count sketch; 1% keeps every
# day's estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (rank error at most n / accuracy).
QUANTILE_ACCURACY = 100_000
# Addresses shared by more logins than this are carrier NAT or cafes, not links.
MAX_LOGINS_PER_ADDRESS = 50


def gamer_session_table(raw: DataFrame) -> DataFrame:
    return sessionize(raw, "user_login", "datetime_iso8601", SESSION_GAP_SECONDS)


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    s = session_seconds(sessions)
    return s.groupBy(F.to_date("session_start").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))


def weekly_retention(raw: DataFrame) -> DataFrame:
    """Gamers of each first-seen week active again N weeks later.

    Activity is reduced to distinct (gamer, week) pairs first, so a hot
    account contributes one row per week, not one per event.
    """
    e = raw.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull())
    weeks = e.select("user_login", F.to_date(F.date_trunc("week", "datetime_iso8601")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_login").agg(F.min("week").alias("cohort_week"))
    j = weeks.join(cohorts, "user_login")
    offset = (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    return j.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("active_gamers"))


def approx_daily_active(raw: DataFrame) -> DataFrame:
    e = raw.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull())
    return e.groupBy(F.to_date("datetime_iso8601").alias("event_date")).agg(
        F.approx_count_distinct("user_login", DISTINCT_RSD).cast("double").alias("approx_gamers"))


def approx_session_quantiles(sessions: DataFrame) -> DataFrame:
    s = session_seconds(sessions)
    qs = s.agg(F.percentile_approx("seconds", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("s"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.s").cast("double").alias("seconds"))


def heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Logins with at least ``share`` of all raw rows, with their row counts.

    Counts are exact (a map-side combined count per login), which is within
    any error bound; the total row count is one scalar.
    """
    n = raw.count()
    counts = raw.where(F.col("user_login").isNotNull()).groupBy("user_login").agg(
        F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= F.lit(share * n)).select(
        "user_login", F.col("c").cast("double").alias("approx_rows"))


def shared_address_components(raw: DataFrame, max_logins: int = MAX_LOGINS_PER_ADDRESS) -> DataFrame:
    """Logins linked through shared valid addresses, grouped into connected components.

    Each address links its logins as a star around its least login, so the
    edge count is linear in the (address, login) pairs - never all pairs.
    """
    pairs = raw.where(F.col("user_login").isNotNull() & is_valid_ipv4("ip_address")) \
        .select("ip_address", "user_login").distinct()
    per_ip = pairs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"), F.min("user_login").alias("hub"))
    stars = pairs.join(per_ip.where(F.col("n") <= max_logins), "ip_address") \
        .where(F.col("user_login") != F.col("hub")).select(F.col("user_login").alias("src"), F.col("hub").alias("dst"))
    comps = connected_components(stars)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_login"), F.col("component").alias("component_id"), "component_size")


# -- runners --------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")


def gamer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gamer's play sessions, split at 30 idle minutes."""
    return gamer_session_table(_raw(spark, data_dir))


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts and lengths per UTC day of session start."""
    return daily_session_stats(gamer_session_table(_raw(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of first-seen cohorts."""
    return weekly_retention(_raw(spark, data_dir))


def daily_active_gamers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct gamers per UTC day."""
    return approx_daily_active(_raw(spark, data_dir))


def session_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and tail session lengths."""
    return approx_session_quantiles(gamer_session_table(_raw(spark, data_dir)))


def heavy_hitter_gamers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins producing at least 1% of raw rows."""
    return heavy_hitters(_raw(spark, data_dir))


def account_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins linked through shared addresses, grouped into components."""
    return shared_address_components(_raw(spark, data_dir))


# -- DuckDB statements of the same results, used by the tests -------------------

GAMER_SESSIONS_SQL = """
WITH e AS (SELECT user_login, datetime_iso8601 AS t FROM raw_logs
           WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL
                      OR epoch_us(t) - epoch_us(lag(t) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_login ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_login ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_login, min(t) AS session_start, max(t) AS session_end, count(*) AS events
FROM g GROUP BY user_login, sid
"""

SESSION_LENGTH_STATS_SQL = f"""
WITH s AS ({GAMER_SESSIONS_SQL}),
l AS (SELECT session_start, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS seconds FROM s)
SELECT CAST(session_start AS DATE) AS event_date, count(*) AS sessions, avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds
FROM l GROUP BY 1
"""

RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_login, CAST(date_trunc('week', datetime_iso8601) AS DATE) AS week
           FROM raw_logs WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL),
c AS (SELECT user_login, min(week) AS cohort_week FROM w GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_gamers
FROM w JOIN c USING (user_login) GROUP BY 1, 2
"""
