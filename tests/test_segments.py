"""Behaviour segments and automated-play scores on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from playtrail.plans import segments as sg
from playtrail.tables import ENRICHED_SCHEMA, RAW_SCHEMA
from tests.conftest import data_root


def _made_up_rows(spark):
    # Made-up gamers: one login plays every minute around the clock from a
    # farm address; twelve others play short irregular evening sessions.
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 3, 4)
    raw, enh = [], []
    for i in range(3 * 24 * 60):
        t = t0 + dt.timedelta(minutes=i)
        raw.append(("f", i, t0, t, "heartbeat", "farm_bot", "10.0.0.1"))
    for g in range(12):
        for day in range(3):
            start = t0 + dt.timedelta(days=day, hours=19, minutes=rnd.randint(0, 90))
            t = start
            for _ in range(rnd.randint(3, 8)):
                t += dt.timedelta(minutes=rnd.choice([1, 4, 9, 17, 25]))
                raw.append(("f", len(raw), t0, t, rnd.choice(["login", "match_start", "match_end"]),
                            f"human_{g}", f"10.0.{g}.2"))
    for r in raw:
        enh.append((r[6], r[5], r[4], r[3], "c", "r", "k", "UTC", r[3], r[3].strftime("%a"), "x"))
    for g in range(40):
        raw.append(("f", len(raw), t0, t0, "login", f"farm_{g}", "10.0.0.1"))
    return spark.createDataFrame(raw, RAW_SCHEMA), spark.createDataFrame(enh, ENRICHED_SCHEMA)


def test_bot_scores_rank_the_automated_login_first(spark):
    raw, enh = _made_up_rows(spark)
    scores = {r.user_login: r.score for r in sg.bot_scores(raw, enh).collect()}
    assert len(scores) == 53
    assert max(scores, key=scores.get) == "farm_bot"
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert scores["farm_bot"] >= sg.BOT_THRESHOLD > max(v for k, v in scores.items() if k.startswith("human"))


def test_segments_cover_every_gamer_once(spark):
    raw, enh = _made_up_rows(spark)
    rows = sg.behaviour_segments(raw, enh, k=3).collect()
    names = [r.gamer_name for r in rows]
    assert len(names) == len(set(names)) == 53
    seg = {r.gamer_name: r.segment for r in rows}
    assert all(0 <= s < 3 for s in seg.values())
    assert seg["farm_bot"] not in {seg[f"human_{g}"] for g in range(12)}


def test_only_the_grinding_account_of_the_test_tables_is_flagged(spark):
    folder = f"{data_root()}/sf0.01"
    raw, enh = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("raw_logs", "events_enhanced"))
    assert [r.user_login for r in sg.bot_scores(raw, enh).where("likely_bot").collect()] == ["grindbot_0"]
