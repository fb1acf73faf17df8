"""The churn forecast: its ranking, and that only known rows reach it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from playtrail.plans import churn


def test_forecast_ranks_leavers_higher(spark, odd_dir):
    rows = churn.gamer_churn_forecast(spark, odd_dir).collect()
    left, stayed = [[r.churn_score for r in rows if r.churned is c] for c in (True, False)]
    assert len({r.user_login for r in rows}) == len(rows) and min(len(left), len(stayed)) >= 100
    wins = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert wins >= 0.65 * len(left) * len(stayed)


def test_rows_unknown_at_the_date_change_no_score(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_logs.parquet")
    limit = F.lit(churn.AS_OF)
    known = raw.where((F.col("load_ltz") < limit) & (F.col("datetime_iso8601") < F.lit(churn.AS_OF.replace(tzinfo=None))))

    def scores(rows):
        plays = churn._plays(rows)
        model = churn.train(plays, churn.AS_OF, churn.HORIZON)
        return {r.user_login: round(r.churn_score, 6) for r in churn.forecast(plays, model, churn.AS_OF).collect()}

    assert scores(raw) == scores(known)


def test_without_earlier_play_every_chance_is_even(spark, small_dir):
    plays = churn._plays(spark.read.parquet(f"{small_dir}/raw_logs.parquet"))
    assert churn.train(plays, churn.AS_OF - timedelta(days=3650), churn.HORIZON) is None
    assert {r.churn_score for r in churn.forecast(plays, None, churn.AS_OF).collect()} == {0.5}
