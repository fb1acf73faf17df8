"""Gamer behaviour segments and automated-play scores.

Both jobs build one feature row per gamer with grouped aggregates (combined
map-side, so a hot account never sits whole in one task), then work on that
per-gamer table: segments with distributed k-means from ``pyspark.ml``, bot
scores with column arithmetic against a few scalar thresholds.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.ip import is_valid_ipv4
from playtrail.operators.sessions import session_seconds, sessionize
from playtrail.session import shared_dir
from playtrail.tables import read_table

# Event names profiled in the event mix; everything else counts as "other".
MIX_EVENTS = ["login", "logout", "match_start", "match_end", "level_up", "purchase", "heartbeat"]
# Local-time parts of day used for the hour profile: [start hour, end hour).
DAY_PARTS = {"night": (0, 6), "morning": (6, 12), "afternoon": (12, 18), "evening": (18, 24)}
SEGMENTS = 6
LONG_SESSION_SECONDS = 4 * 3600
BOT_THRESHOLD = 0.6
# Gaps within sessions from which their regularity is judged.
MIN_GAPS = 10
# Share of all events at which a login's volume counts fully towards its score.
BOT_SHARE = 0.1


def local_profile(enhanced: DataFrame) -> DataFrame:
    """Per gamer: local part-of-day shares, weekend share and hours of day covered."""
    e = enhanced.where(F.col("gamer_name").isNotNull() & F.col("game_event_ltz").isNotNull())
    h = F.hour("game_event_ltz")
    aggs = [F.avg(F.when(h.between(lo, hi - 1), 1.0).otherwise(0.0)).alias(f"{name}_share")
            for name, (lo, hi) in DAY_PARTS.items()]
    aggs += [F.avg(F.when(F.col("dow_name").isin("Sat", "Sun"), 1.0).otherwise(0.0)).alias("weekend_share"),
             F.count_distinct(h).alias("hours_covered")]
    return e.groupBy(F.col("gamer_name").alias("user_login")).agg(*aggs)


def event_mix(raw: DataFrame) -> DataFrame:
    """Per login: event count and share of each profiled event name (case and spaces folded)."""
    name = F.lower(F.trim("user_event"))
    aggs = [F.avg(F.when(name == ev, 1.0).otherwise(0.0)).alias(f"{ev}_share") for ev in MIX_EVENTS]
    return raw.where(F.col("user_login").isNotNull()).groupBy("user_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.date_trunc("hour", "datetime_iso8601")).alias("active_hours"), *aggs)


def session_profile(raw: DataFrame) -> DataFrame:
    """Per login: its sessions, their lengths, and how regularly events follow each other within them.

    ``gap_cv`` is the coefficient of variation of the gaps; the pauses between
    sessions, which would outweigh them, do not count.  Few gaps give NULL.
    """
    s = session_seconds(sessionize(raw, "user_login", "datetime_iso8601", squared_gaps=True))
    gaps, mean = F.sum(F.col("events") - 1), F.sum("seconds") / F.sum(F.col("events") - 1)
    spread = F.sqrt(F.greatest(F.sum("squared_gaps") / gaps - mean * mean, F.lit(0.0)))
    return s.groupBy("user_login").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("seconds").alias("avg_session_seconds"),
        F.avg(F.when(F.col("seconds") >= LONG_SESSION_SECONDS, 1.0).otherwise(0.0)).alias("long_session_share"),
        F.when((gaps >= MIN_GAPS) & (F.sum("seconds") > 0), spread / mean).alias("gap_cv"))


def address_profile(raw: DataFrame) -> DataFrame:
    """Per login: distinct valid addresses and the most logins seen on any of them."""
    pairs = raw.where(F.col("user_login").isNotNull() & is_valid_ipv4("ip_address")) \
        .select("user_login", "ip_address").distinct()
    per_ip = pairs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("ip_logins"))
    return pairs.join(per_ip, "ip_address").groupBy("user_login").agg(
        F.count(F.lit(1)).alias("addresses"), F.max("ip_logins").alias("max_address_logins"))


def gamer_features(raw: DataFrame, enhanced: DataFrame) -> DataFrame:
    """One row per login; shares of local time are NULL where no local time is known."""
    return event_mix(raw).join(session_profile(raw).drop("gap_cv").na.fill(0.0), "user_login", "left") \
        .na.fill(0.0).join(local_profile(enhanced), "user_login", "left")


def behaviour_segments(raw: DataFrame, enhanced: DataFrame, k: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """Assign every gamer to one of ``k`` play-pattern segments with k-means.

    Where a gamer's local times are unknown, the averages of the others stand
    in for them, so that missing data does not make a segment of its own.
    """
    shared_dir(raw.sparkSession)
    f = gamer_features(raw, enhanced).withColumn(
        "log_events", F.log1p("events")).withColumn("log_session", F.log1p("avg_session_seconds"))
    local = [f"{p}_share" for p in DAY_PARTS] + ["weekend_share"]
    cols = ([f"{c}_or_mean" for c in local] + ["log_events", "log_session", "long_session_share"]
            + [f"{e}_share" for e in MIX_EVENTS])
    # k-means passes over its input once per iteration; the per-gamer table is
    # persisted (one row per gamer, not per event) so the feature pipeline over
    # the raw events runs once, and written out so the result does not depend on it.
    f = f.persist()
    try:
        means = f.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in local]).first()
        vec = VectorAssembler(inputCols=cols, outputCol="raw_features").transform(
            f.withColumns({f"{c}_or_mean": F.coalesce(c, F.lit(means[c])) for c in local}))
        scaled = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True) \
            .fit(vec).transform(vec)
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
        out = model.transform(scaled).select(
            F.col("user_login").alias("gamer_name"), F.col("segment").cast("int"), "events", "sessions",
            "avg_session_seconds", *[f"{p}_share" for p in DAY_PARTS], "weekend_share",
            *[f"{e}_share" for e in MIX_EVENTS])
        return out.checkpoint()
    finally:
        f.unpersist()


def bot_scores(raw: DataFrame, enhanced: DataFrame) -> DataFrame:
    """Score each login 0..1 for automated play; ``likely_bot`` above the threshold.

    The score averages six signals: a high event rate per active hour
    (relative to the 95th percentile of all logins), a large share of
    all events, regular spacing within sessions, coverage of the 24 local
    hours, a share of very long sessions, and use of addresses shared by many
    logins.
    """
    shared_dir(raw.sparkSession)
    f = event_mix(raw).join(session_profile(raw), "user_login", "left") \
        .join(local_profile(enhanced).select("user_login", "hours_covered"), "user_login", "left") \
        .join(address_profile(raw), "user_login", "left")
    f = f.withColumn("events_per_active_hour", F.col("events") / F.greatest(F.col("active_hours"), F.lit(1)))
    # The per-login table feeds both the rate percentile and the scores.
    f = f.checkpoint()
    usual_rate, total = f.agg(F.percentile_approx("events_per_active_hour", 0.95, 10_000), F.sum("events")).first()
    rate = F.least(F.col("events_per_active_hour") / F.lit(float(usual_rate or 1)), F.lit(1.0))
    volume = F.least(F.col("events") / F.lit(BOT_SHARE * (total or 1)), F.lit(1.0))
    regular = F.when(F.col("gap_cv").isNull(), F.lit(0.0)).otherwise(
        F.lit(1.0) - F.least(F.col("gap_cv"), F.lit(1.0)))
    coverage = F.coalesce(F.col("hours_covered"), F.lit(0)) / F.lit(24.0)
    long_share = F.coalesce(F.col("long_session_share"), F.lit(0.0))
    shared = F.least(F.coalesce(F.col("max_address_logins"), F.lit(1)) / F.lit(50.0), F.lit(1.0))
    score = (rate + volume + regular + coverage + long_share + shared) / F.lit(6.0)
    return f.select("user_login", "events", "events_per_active_hour", "gap_cv",
                    F.coalesce("hours_covered", F.lit(0)).alias("hours_covered"), "sessions",
                    "avg_session_seconds", "long_session_share", "addresses", "max_address_logins",
                    score.alias("score"), (score >= F.lit(BOT_THRESHOLD)).alias("likely_bot"))


def gamer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of every gamer from local hours, weekdays, sessions and event mix."""
    return behaviour_segments(read_table(spark, data_dir, "raw_logs"), read_table(spark, data_dir, "events_enhanced"))


def bot_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automated-play score of every login."""
    return bot_scores(read_table(spark, data_dir, "raw_logs"), read_table(spark, data_dir, "events_enhanced"))
