"""Enrichment, IP functions and the range join against DuckDB statements of the same results."""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F

from playtrail.functions.ip import ip_join_key, ip_to_int
from playtrail.functions.times import day_name, hour_of_day, local_time
from playtrail.operators.geo import ip_range_join
from playtrail.plans import enrichment as en
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    (en.enriched_events, en.ENRICHED_EVENTS_SQL),
    (en.ip_to_int_query, en.IP_TO_INT_SQL),
    (en.ip_join_key_query, en.IP_JOIN_KEY_SQL),
    (en.range_predicate, en.RANGE_PREDICATE_SQL),
    (en.ip_range_join_query, en.IP_RANGE_JOIN_SQL),
    (en.ip_range_join_all_buckets, en.IP_RANGE_JOIN_ALL_BUCKETS_SQL),
    (en.convert_timezone, en.CONVERT_TIMEZONE_SQL),
    (en.time_of_day_join, en.TIME_OF_DAY_JOIN_SQL),
    (en.day_name_query, en.DAY_NAME_SQL),
    (en.hour_of_day_query, en.HOUR_OF_DAY_SQL),
    (en.csv_lookup_load, en.CSV_LOOKUP_LOAD_SQL),
    (en.enrichment_drop_audit, en.ENRICHMENT_DROP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), duck_rows(d, sql))


def test_addresses_are_taken_apart_once_per_event(spark, small_dir):
    plan = en.enrich(*en._inputs(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(ip_address") == 1


def test_local_times_are_converted_once_and_not_for_every_range_compared(spark, small_dir):
    plan = en.enrich(*en._inputs(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("convert_timezone(") == 1


ADDRESSES = [
    ("0.0.0.0", 0), ("192.0.2.1", 3221225985), ("198.51.100.255", 3325256959),
    ("255.255.255.255", 4294967295), ("256.1.1.1", None), ("1.2.3", None), ("01.2.3.4", None),
    ("2001:db8::1", None), ("", None), (None, None), (" 1.2.3.4", None), ("1.2.3.4 ", None),
    ("1.2.3.4\n", None), ("+1.2.3.4", None), ("1.2.3.4.5", None), ("0x01.2.3.4", None),
    ("::ffff:1.2.3.4", None), ("10.0.0.00", None),
]


def test_ip_edge_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in ADDRESSES], "ip string")
    got = {r.ip: (r.v, r.k) for r in df.select("ip", ip_to_int("ip").alias("v"),
                                               ip_join_key("ip").alias("k")).collect()}
    for text, value in ADDRESSES:
        key = None if value is None else value & 0xFFFF0000
        assert got[text] == (value, key), text


def test_ip_matches_python_ipaddress(spark):
    import random
    rnd = random.Random(7)
    texts = [str(ipaddress.IPv4Address(rnd.getrandbits(32))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    for r in df.select("ip", ip_to_int("ip").alias("v")).collect():
        assert r.v == int(ipaddress.IPv4Address(r.ip))


def test_local_time_edge_cases(spark):
    import datetime as dt
    cases = [
        ("2023-03-12 08:59:59", "America/Denver", "2023-03-12 01:59:59", "Sun", 1),
        ("2023-03-12 09:00:00", "America/Denver", "2023-03-12 03:00:00", "Sun", 3),
        ("2023-11-05 07:30:00", "America/Denver", "2023-11-05 01:30:00", "Sun", 1),
        ("2023-11-05 08:30:00", "America/Denver", "2023-11-05 01:30:00", "Sun", 1),
        ("2023-06-27 18:15:00", "Asia/Kathmandu", "2023-06-28 00:00:00", "Wed", 0),
        ("2023-12-31 10:00:00", "Pacific/Kiritimati", "2024-01-01 00:00:00", "Mon", 0),
        ("2024-01-01 05:00:00", "Pacific/Honolulu", "2023-12-31 19:00:00", "Sun", 19),
    ]
    df = spark.createDataFrame([(u, z) for u, z, *_ in cases], "u string, z string") \
        .select(F.col("u").cast("timestamp_ntz").alias("u"), "z")
    out = df.select(local_time("u", "z").alias("l")).select(
        "l", day_name("l").alias("d"), hour_of_day("l").alias("h")).collect()
    for row, (_, _, local, dow, hour) in zip(out, cases):
        assert row.l == dt.datetime.fromisoformat(local)
        assert (row.d, row.h) == (dow, hour)


def test_range_join_edges(spark):
    geo = spark.createDataFrame([
        (65536 * 10, 65536 * 10 + 100, 65536 * 10 + 200, "a", "r", "c", "UTC"),
        (65536 * 10, 65536 * 10 + 150, 65536 * 10 + 300, "b", "r", "c", "UTC"),
        (65536 * 11, 65536 * 11 + 65000, 65536 * 12 + 10, "spill", "r", "c", "UTC"),
    ], "join_key bigint, start_ip_int bigint, end_ip_int bigint, city string, region string, "
       "country string, timezone string")
    ev = spark.createDataFrame([("0.10.0.100",), ("0.10.0.200",), ("0.10.0.99",), ("0.10.0.160",),
                                ("0.10.1.44",), ("0.10.1.45",), ("0.12.0.5",), ("0.11.253.233",), (None,), ("x",)],
                               "ip_address string")
    got = sorted((r.ip_address, r.city) for r in ip_range_join(ev, geo).collect())
    assert got == sorted([("0.10.0.100", "a"), ("0.10.0.200", "a"), ("0.10.0.200", "b"),
                          ("0.10.0.160", "a"), ("0.10.0.160", "b"), ("0.10.1.44", "b"),
                          ("0.11.253.233", "spill")])


def test_enrichment_plan_has_no_nested_loop_or_python(spark, small_dir):
    raw, geo, labels = en._inputs(spark, small_dir)
    plan = en.enrich(raw, geo, labels)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "BroadcastHashJoin" in plan


def test_hour_label_csv(spark, tmp_path):
    from playtrail.sources.lookup import read_hour_labels_csv
    # Made-up lookup file: a space after each comma and CRLF line ends.
    labels = ["Late at night"] * 3 + ["Toward morning"] * 3 + ["Early Morning"] * 6 + ["Afternoon"] * 6 + \
        ["Evening"] * 6
    text = "hour, TOD_NAME\r\n" + "".join(f"{h}, {name}\r\n" for h, name in enumerate(labels))
    path = tmp_path / "time_of_day.csv"
    path.write_bytes(text.encode("utf-8"))
    got = {r.hour: r.tod_name for r in read_hour_labels_csv(spark, str(path)).collect()}
    assert got == dict(enumerate(labels))
