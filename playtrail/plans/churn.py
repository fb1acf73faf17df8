"""Churn forecast: which gamers will not play in the coming weeks.

A logistic regression learns from an earlier date, whose following weeks are
already known, how recent and frequent play relates to staying.  The same
features as of today then give each gamer's chance of leaving.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.session import run_dir
from playtrail.tables import read_table

AS_OF = datetime(2024, 4, 10, tzinfo=timezone.utc)
HORIZON = timedelta(days=14)
DAY = 86_400 * 1_000_000
# Play is counted over these numbers of past days.
WINDOWS = [3, 7, 14, 28]
FEATURES = ["recency", *[f"{kind}_{days}" for days in WINDOWS for kind in ("days", "events")]]


def _micros(time: datetime) -> int:
    return (time - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _plays(raw: DataFrame) -> DataFrame:
    return raw.where("user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL").select(
        "user_login", epoch_micros_ntz("datetime_iso8601").alias("at"), F.unix_micros("load_ltz").alias("loaded"))


def play_features(plays: DataFrame, as_of: datetime) -> DataFrame:
    """Per login with a play known at ``as_of``, how recently and how often it played by then."""
    now = _micros(as_of)
    days = plays.where((F.col("at") < now) & (F.col("loaded") < now)) \
        .groupBy("user_login", F.floor((F.lit(now - 1) - F.col("at")) / DAY).alias("day")) \
        .agg(F.count("*").alias("n"), F.max("at").alias("last"))
    counts = []
    for span in WINDOWS:
        recent = F.col("day") < span
        counts += [F.count_if(recent).cast("double").alias(f"days_{span}"),
                   F.log1p(F.sum(F.when(recent, F.col("n")).otherwise(0))).alias(f"events_{span}")]
    return days.groupBy("user_login").agg(F.log1p((F.lit(now) - F.max("last")) / DAY).alias("recency"), *counts)


def with_outcome(logins: DataFrame, plays: DataFrame, as_of: datetime, horizon: timedelta) -> DataFrame:
    """Add ``churned``: whether the login has no play from ``as_of`` until the horizon ends."""
    stayed = plays.where((F.col("at") >= _micros(as_of)) & (F.col("at") < _micros(as_of + horizon))) \
        .select("user_login").distinct().withColumn("stayed", F.lit(True))
    return logins.join(stayed, "user_login", "left").withColumn("churned", F.col("stayed").isNull()).drop("stayed")


def train(plays: DataFrame, as_of: datetime, horizon: timedelta) -> LogisticRegressionModel | None:
    """Learn from the last horizon before ``as_of``, by what was known then; None if nobody had played yet."""
    now = _micros(as_of)
    known = plays.where((F.col("at") < now) & (F.col("loaded") < now))
    rows = with_outcome(play_features(known, as_of - horizon), known, as_of - horizon, horizon)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.withColumn("label", F.col("churned").cast("double"))).select("features", "label").persist()
    try:
        return None if rows.isEmpty() else LogisticRegression(regParam=0.01).fit(rows)
    finally:
        rows.unpersist()


def forecast(plays: DataFrame, model: LogisticRegressionModel | None, as_of: datetime) -> DataFrame:
    """Each known login's chance of leaving; without a model every chance is one half."""
    logins = play_features(plays, as_of)
    if model is None:
        return logins.select("user_login", F.lit(0.5).alias("churn_score"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(logins))
    # The model knows one class only if all earlier outcomes were "stayed".
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("user_login", chance.alias("churn_score"))


def gamer_churn_forecast(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF,
                         horizon: timedelta = HORIZON) -> DataFrame:
    """Forecast and outcome per login; the trained model is stored for later scoring."""
    plays = _plays(read_table(spark, data_dir, "raw_logs"))
    model = train(plays, as_of, horizon)
    if model is not None:
        model.save(run_dir(spark, "churn_model"))
    return with_outcome(forecast(plays, model, as_of), plays, as_of, horizon)
