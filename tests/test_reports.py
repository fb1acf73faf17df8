"""Activity analytics and data-quality reports against DuckDB statements."""

from __future__ import annotations

import pytest

from playtrail.plans import activity as ac
from playtrail.plans import quality as qu
from playtrail.tables import RAW_SCHEMA
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    (ac.events_per_country_day, ac.EVENTS_PER_COUNTRY_DAY_SQL),
    (ac.local_activity_by_tod, ac.LOCAL_ACTIVITY_BY_TOD_SQL),
    (ac.daily_active_gamers, ac.DAILY_ACTIVE_GAMERS_SQL),
    (ac.top_gamers_by_events, ac.TOP_GAMERS_BY_EVENTS_SQL),
    (ac.gamer_first_last_seen, ac.GAMER_FIRST_LAST_SEEN_SQL),
    (ac.gamer_country_switches, ac.GAMER_COUNTRY_SWITCHES_SQL),
    (ac.impossible_travel, ac.IMPOSSIBLE_TRAVEL_SQL),
    (ac.shared_ip_gamers, ac.SHARED_IP_GAMERS_SQL),
    (ac.utc_offset_per_event, ac.UTC_OFFSET_PER_EVENT_SQL),
    (ac.country_region_rollup, ac.COUNTRY_REGION_ROLLUP_SQL),
    (qu.invalid_ip_report, qu.INVALID_IP_REPORT_SQL),
    (qu.raw_duplicate_rows, qu.RAW_DUPLICATE_ROWS_SQL),
    (qu.raw_dedup_by_event_key, qu.RAW_DEDUP_BY_EVENT_KEY_SQL),
    (qu.late_arrivals, qu.LATE_ARRIVALS_SQL),
    (qu.rows_per_file_profile, qu.ROWS_PER_FILE_PROFILE_SQL),
    (qu.null_rate_profile, qu.NULL_RATE_PROFILE_SQL),
    (qu.reload_detection, qu.RELOAD_DETECTION_SQL),
    (qu.unmatched_ip_buckets, qu.UNMATCHED_IP_BUCKETS_SQL),
    (qu.geo_range_bucket_spill, qu.GEO_RANGE_BUCKET_SPILL_SQL),
    (qu.geo_bucket_explode, qu.GEO_BUCKET_EXPLODE_SQL),
    (qu.geo_range_overlaps, qu.GEO_RANGE_OVERLAPS_SQL),
    (qu.enrichment_coverage_by_network, qu.ENRICHMENT_COVERAGE_BY_NETWORK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), duck_rows(d, sql))


@pytest.mark.parametrize("seconds", [60, 20_000])
def test_travel_within_any_time(spark, small_dir, seconds):
    published = spark.read.parquet(f"{small_dir}/events_enhanced.parquet")
    sql = ac.IMPOSSIBLE_TRAVEL_SQL.replace("3600 SECOND", f"{seconds} SECOND")
    assert_same(rows_of(ac.travel_pairs(published, seconds)), duck_rows(small_dir, sql))


def test_overlaps_identical_rows_and_wide_ranges(spark):
    geo = spark.createDataFrame([
        (0, 10, 20, "x", None, None, None), (0, 10, 20, "x", None, None, None),
        (0, 15, 70000, None, None, None, None), (65536, 69000, 69010, "y", None, None, None),
        (0, 30, 40, "z", None, None, None),
    ], "join_key bigint, start_ip_int bigint, end_ip_int bigint, city string, region string, "
       "country string, timezone string")
    got = sorted(tuple(r) for r in qu.range_overlaps(geo).collect())
    assert got == sorted([
        (10, 20, "x", 10, 20, "x", 10, 20),
        (10, 20, "x", 15, 70000, None, 15, 20), (10, 20, "x", 15, 70000, None, 15, 20),
        (15, 70000, None, 30, 40, "z", 30, 40),
        (15, 70000, None, 69000, 69010, "y", 69000, 69010),
    ])


def test_only_repeated_rows_are_compared_in_full(spark):
    rows = [("a", 1, None, None, "x", None, "1.1.1.1"), ("a", 1, None, None, None, "x", "1.1.1.1"), ("b", 2, None, None, None, None, None)]
    found = qu.duplicate_rows(spark.createDataFrame([*rows, rows[0], rows[2], rows[2]], RAW_SCHEMA.replace("_ntz", "")))
    assert {tuple(r) for r in found.collect()} == {(*rows[0], 2), (*rows[2], 3)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
