"""Publishing new files, send times and load alarms."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from playtrail.functions.times import utc_instant
from playtrail.operators.resends import resends
from playtrail.plans import audits, campaigns, publishing
from playtrail.plans.enrichment import enrichment_sql
from playtrail.plans.loading import raw_events
from playtrail.tables import RAW_SCHEMA
from tests.helpers import _norm, assert_same, duck, duck_rows, rows_of

PUBLISHED_SQL = """
WITH kept AS (SELECT * FROM new_rows n WHERE NOT EXISTS (
  SELECT 1 FROM raw_logs r WHERE r.user_login = n.user_login AND r.user_event = n.user_event AND r.ip_address = n.ip_address
  AND abs(epoch_us(r.datetime_iso8601) - epoch_us(n.datetime_iso8601)) < 1000000))
SELECT * FROM events_enhanced
UNION ALL
SELECT * FROM ({}) s WHERE NOT EXISTS (SELECT 1 FROM events_enhanced t WHERE t.gamer_name = s.gamer_name
  AND t.game_event_utc = s.game_event_utc AND t.game_event_name = s.game_event_name)
""".format(enrichment_sql("kept"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_rows_match_duckdb(spark, request, which):
    import collections
    d = request.getfixturevalue(which)
    con = duck(d)
    con.register("new_rows", raw_events(spark, d).toArrow())
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(PUBLISHED_SQL).fetchall())
    assert_same(rows_of(publishing.publish_new_files(spark, d)), expected)


def test_resends(spark):
    at = lambda ms, login="a": ("x", ms, None, dt.datetime(2024, 4, 1) + dt.timedelta(milliseconds=ms), "login", login, "1.1.1.1")
    table = lambda *rows: spark.createDataFrame(rows, RAW_SCHEMA)
    found = resends(table(at(5000), at(6001), at(8999), at(9001), at(5000, None), at(5000, "A")),
                    table(at(5000), at(5000), at(5500), at(8000), at(5000, None)))
    assert {r.log_file_row_id: r.loaded_row_id for r in found.collect()} == {5000: 5000, 6001: 5500, 8999: 8000}


ZONES = ["Europe/Berlin", "America/New_York", "Australia/Lord_Howe", "Asia/Beirut", "Pacific/Apia", "Asia/Kathmandu", "America/St_Johns"]
DATES = [dt.date(2024, 3, 31), dt.date(2024, 10, 27), dt.date(2024, 3, 10), dt.date(2024, 10, 6), dt.date(2011, 12, 30),
         dt.date(2011, 3, 13), dt.date(2024, 4, 7)]


def _expected_instant(local, zone):
    """The first minute, in order of time, at which clocks show the local time or a later one."""
    start = (local - dt.timedelta(hours=40)).replace(tzinfo=dt.timezone.utc)
    for minute in range(80 * 60):
        instant = start + dt.timedelta(minutes=minute)
        if instant.astimezone(zone).replace(tzinfo=None) >= local:
            return instant.replace(tzinfo=None)


def test_local_times_back_to_utc(spark):
    rows = [(dt.datetime.combine(d, dt.time(h)), z) for d in DATES for z in ZONES for h in (0, 1, 2, 3, 12, 23)]
    df = spark.createDataFrame(rows, "local timestamp_ntz, zone string")
    got = {(r.local, r.zone): r.at for r in df.select("*", utc_instant("local", "zone").alias("at")).collect()}
    assert got == {(local, zone): _expected_instant(local, ZoneInfo(zone)) for local, zone in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_schedule(spark, request, which):
    d = request.getfixturevalue(which)
    sql = """
WITH e AS (SELECT * FROM events_enhanced WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL),
c AS (SELECT gamer_name, hour(game_event_ltz) AS played, count(*) AS n FROM e GROUP BY 1, 2)
SELECT gamer_name, (SELECT gamer_ltz_name FROM e x WHERE x.gamer_name = g.gamer_name ORDER BY game_event_utc DESC, gamer_ltz_name LIMIT 1),
       (SELECT CAST(played AS INTEGER) FROM c x WHERE x.gamer_name = g.gamer_name ORDER BY n DESC, played LIMIT 1)
FROM (SELECT DISTINCT gamer_name FROM e) g"""
    got = campaigns.offer_send_schedule(spark, d)
    assert_same(rows_of(got.drop("send_at")), duck_rows(d, sql))
    local = F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("send_at").cast("timestamp_ntz"))
    wrong = got.where((F.hour(local) != F.col("send_hour")) | (F.to_date(local) != F.lit(campaigns.SEND_DATE)))
    assert {r.send_hour for r in wrong.collect()} <= {0, 1, 2, 3}  # hours that clocks skip on that day


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_volumes_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(rows_of(audits.load_volume_alarm(spark, d)), duck_rows(d, audits.LOAD_VOLUME_ALARM_SQL))


def test_missing_files_raise_an_alarm(spark):
    rows = [(f"{day}-{i}", 1, dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day), dt.datetime(2024, 1, 1, 11) + dt.timedelta(days=day),
             None, None, None) for day in range(60) for i in range(10) if day != 50 or i < 3]
    got = audits.load_volumes(spark.createDataFrame(rows, RAW_SCHEMA)).where("few_rows OR late_files").collect()
    assert [(r.load_date, r.few_rows, r.late_files) for r in got] == [(dt.date(2024, 2, 20), True, False)]
