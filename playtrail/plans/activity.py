"""Gamer-activity analytics over the enriched table.

Every report is a grouped aggregate with partial (map-side) aggregation, so
a hot key - one bot account, one shared address, one country - is combined
inside each task before the shuffle instead of landing whole in one task.
Distinct counts are computed by Spark's two-level distinct aggregation, which
also pre-aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.tables import read_table


def per_country_day(enhanced: DataFrame) -> DataFrame:
    return enhanced.groupBy("country", F.to_date("game_event_ltz").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("events"))


def per_weekday_and_part_of_day(enhanced: DataFrame) -> DataFrame:
    return enhanced.groupBy("dow_name", "tod_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("gamer_name").alias("gamers"))


def daily_active(enhanced: DataFrame) -> DataFrame:
    e = enhanced.where(F.col("gamer_name").isNotNull() & F.col("game_event_utc").isNotNull())
    return e.groupBy(F.to_date("game_event_utc").alias("event_date")) \
        .agg(F.count_distinct("gamer_name").alias("active_gamers"))


def top_gamers(enhanced: DataFrame, k: int = 10) -> DataFrame:
    """The k gamers with most rows; ties broken by name in code-point order.

    The limit runs as a per-partition top-k followed by a merge of k rows.
    """
    counts = enhanced.where(F.col("gamer_name").isNotNull()).groupBy("gamer_name") \
        .agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("gamer_name").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("gamer_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "gamer_name", "events")


def first_last_seen(enhanced: DataFrame) -> DataFrame:
    return enhanced.where(F.col("gamer_name").isNotNull()).groupBy("gamer_name").agg(
        F.min("game_event_utc").alias("first_utc"), F.max("game_event_utc").alias("last_utc"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("country").alias("countries"))


def country_switches(enhanced: DataFrame) -> DataFrame:
    e = enhanced.where(F.col("gamer_name").isNotNull() & F.col("game_event_utc").isNotNull()
                       & F.col("country").isNotNull())
    return e.groupBy("gamer_name", F.to_date("game_event_utc").alias("event_date")) \
        .agg(F.count_distinct("country").alias("countries")).where(F.col("countries") >= 2)


def travel_pairs(enhanced: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct event times of a gamer, in different countries, < max_seconds apart.

    The successor of each time is found with a window over the gamer and a
    stretch of ``max_seconds``, so no gamer's history sits in one task; the
    successor of a stretch's last time is the first time of the next stretch,
    joined from a summary per gamer and stretch.  Times farther apart cannot
    qualify, so only the next stretch matters.
    """
    e = enhanced.where(F.col("gamer_name").isNotNull() & F.col("game_event_utc").isNotNull()
                       & F.col("country").isNotNull()) \
        .select("gamer_name", F.col("game_event_utc").alias("t"), "country").distinct()
    times = e.select("gamer_name", "t").distinct() \
        .withColumn("chunk", F.floor(epoch_micros_ntz("t") / F.lit(max_seconds * 1_000_000)))
    within = times.withColumn(
        "nt", F.lead("t").over(Window.partitionBy("gamer_name", "chunk").orderBy("t")))
    firsts = times.groupBy("gamer_name", "chunk").agg(F.min("t").alias("next_first")) \
        .withColumn("chunk", F.col("chunk") - 1)
    nxt = within.join(firsts, ["gamer_name", "chunk"], "left") \
        .select("gamer_name", "t", F.coalesce("nt", "next_first").alias("nt"))
    close = nxt.where(F.col("nt").isNotNull() & (
        F.timestamp_diff("MICROSECOND", F.col("t"), F.col("nt")) < F.lit(max_seconds * 1_000_000)))
    a = e.select("gamer_name", "t", F.col("country").alias("from_country"))
    b = e.select("gamer_name", F.col("t").alias("nt"), F.col("country").alias("to_country"))
    pairs = close.join(a, ["gamer_name", "t"]).join(b, ["gamer_name", "nt"]) \
        .where(F.col("from_country") != F.col("to_country"))
    return pairs.select("gamer_name", F.col("t").alias("from_utc"), "from_country",
                        F.col("nt").alias("to_utc"), "to_country").distinct()


def shared_addresses(enhanced: DataFrame, min_gamers: int = 5) -> DataFrame:
    return enhanced.groupBy("ip_address").agg(
        F.count_distinct("gamer_name").alias("gamers"), F.count(F.lit(1)).alias("events")) \
        .where(F.col("gamers") >= min_gamers)


def utc_offsets(enhanced: DataFrame) -> DataFrame:
    diff = F.timestamp_diff("MICROSECOND", F.col("game_event_utc"), F.col("game_event_ltz"))
    minutes = F.floor(diff / F.lit(60_000_000)).cast("int")
    return enhanced.where(F.col("game_event_utc").isNotNull()) \
        .groupBy("gamer_ltz_name", minutes.alias("offset_minutes")).agg(F.count(F.lit(1)).alias("events"))


def region_rollup(enhanced: DataFrame) -> DataFrame:
    """Counts per (country, region), per country, and overall, told apart by ``level``."""
    gid = F.grouping_id("country", "region")
    out = enhanced.rollup("country", "region").agg(F.count(F.lit(1)).alias("events"), gid.alias("g"))
    level = F.when(F.col("g") == 0, F.lit(0)).when(F.col("g") == 1, F.lit(1)).otherwise(F.lit(2))
    return out.select(level.cast("int").alias("level"), "country", "region", "events")


# -- runners --------------------------------------------------------------------

def _enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events_enhanced")


def events_per_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events per country and local calendar day."""
    return per_country_day(_enhanced(spark, data_dir))


def local_activity_by_tod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and gamers per local weekday and part of day."""
    return per_weekday_and_part_of_day(_enhanced(spark, data_dir))


def daily_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active gamers per UTC day."""
    return daily_active(_enhanced(spark, data_dir))


def top_gamers_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The gamers with the most enriched events, ranked."""
    return top_gamers(_enhanced(spark, data_dir), k)


def gamer_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gamer's first and last event and countries played from."""
    return first_last_seen(_enhanced(spark, data_dir))


def gamer_country_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamers seen from two or more countries on one UTC day."""
    return country_switches(_enhanced(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive events of a gamer from different countries under an hour apart."""
    return travel_pairs(_enhanced(spark, data_dir))


def shared_ip_gamers(spark: SparkSession, data_dir: str, min_gamers: int = 5) -> DataFrame:
    """Addresses used by at least ``min_gamers`` gamers."""
    return shared_addresses(_enhanced(spark, data_dir), min_gamers)


def utc_offset_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-minus-UTC offsets seen per time zone."""
    return utc_offsets(_enhanced(spark, data_dir))


def country_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by region within country, with subtotals and a grand total."""
    return region_rollup(_enhanced(spark, data_dir))


# -- DuckDB statements of the same results, used by the tests -------------------

EVENTS_PER_COUNTRY_DAY_SQL = """
SELECT country, CAST(game_event_ltz AS DATE) AS event_date, count(*) AS events
FROM events_enhanced GROUP BY 1, 2
"""

LOCAL_ACTIVITY_BY_TOD_SQL = """
SELECT dow_name, tod_name, count(*) AS events, count(DISTINCT gamer_name) AS gamers
FROM events_enhanced GROUP BY 1, 2
"""

DAILY_ACTIVE_GAMERS_SQL = """
SELECT CAST(game_event_utc AS DATE) AS event_date, count(DISTINCT gamer_name) AS active_gamers
FROM events_enhanced WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL GROUP BY 1
"""

TOP_GAMERS_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, gamer_name) AS INTEGER) AS rank, gamer_name, events
FROM (SELECT gamer_name, count(*) AS events FROM events_enhanced WHERE gamer_name IS NOT NULL GROUP BY 1)
ORDER BY events DESC, gamer_name LIMIT 10
"""

GAMER_FIRST_LAST_SEEN_SQL = """
SELECT gamer_name, min(game_event_utc) AS first_utc, max(game_event_utc) AS last_utc,
       count(*) AS events, count(DISTINCT country) AS countries
FROM events_enhanced WHERE gamer_name IS NOT NULL GROUP BY 1
"""

GAMER_COUNTRY_SWITCHES_SQL = """
SELECT gamer_name, CAST(game_event_utc AS DATE) AS event_date, count(DISTINCT country) AS countries
FROM events_enhanced
WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT country) >= 2
"""

IMPOSSIBLE_TRAVEL_SQL = """
WITH e AS (SELECT DISTINCT gamer_name, game_event_utc AS t, country FROM events_enhanced
           WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND country IS NOT NULL),
ts AS (SELECT DISTINCT gamer_name, t FROM e),
nx AS (SELECT gamer_name, t, lead(t) OVER (PARTITION BY gamer_name ORDER BY t) AS nt FROM ts)
SELECT DISTINCT a.gamer_name, a.t AS from_utc, a.country AS from_country, b.t AS to_utc,
       b.country AS to_country
FROM nx JOIN e a ON a.gamer_name = nx.gamer_name AND a.t = nx.t
JOIN e b ON b.gamer_name = nx.gamer_name AND b.t = nx.nt
WHERE nx.nt - nx.t < INTERVAL 3600 SECOND AND a.country <> b.country
"""

SHARED_IP_GAMERS_SQL = """
SELECT ip_address, count(DISTINCT gamer_name) AS gamers, count(*) AS events
FROM events_enhanced GROUP BY 1 HAVING count(DISTINCT gamer_name) >= 5
"""

UTC_OFFSET_PER_EVENT_SQL = """
SELECT gamer_ltz_name,
       CAST(floor(date_diff('microsecond', game_event_utc, game_event_ltz) / 60000000) AS INTEGER)
         AS offset_minutes, count(*) AS events
FROM events_enhanced WHERE game_event_utc IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_REGION_ROLLUP_SQL = """
SELECT CAST(CASE grouping(country, region) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       country, region, count(*) AS events
FROM events_enhanced GROUP BY ROLLUP (country, region)
"""
