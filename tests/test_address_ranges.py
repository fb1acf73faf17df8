"""IPv6 keys and range joins against Python's ipaddress."""

from __future__ import annotations

import ipaddress
import random

from playtrail.functions.ip import address_key
from playtrail.operators.address_ranges import address_range_join, ipv4_ranges

ODD = ["::", "::1", "1::", "1::2:3", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9",
       "1::2::3", ":::", "::1:", ":1::", "12345::", "g::", "::ffff:181.4.3.2", "::FFFF:1.2.3.4", "::ffff:256.1.1.1", "::ffff:01.2.3.4",
       "64:ff9b::1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "1.2.3.4", "1.2.3", "1.2.3.4.5", "1.2.3.4:1::", " ::1", "::1\n",
       "::1%eth0", "", ":", "1", "1.2.3.4::", "::1.2.3.4:5", None, "0:0:0:0:0:0:0:0", "::0001", "::00001"]


def expected_key(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    if getattr(address, "scope_id", None):
        return None
    return f"{int(address) + (0xFFFF << 32 if address.version == 4 else 0):032x}"


def test_keys(spark):
    rng = random.Random(1)
    some = [ipaddress.IPv6Address(rng.getrandbits(128) & rng.choice([-1, 0xFFFF << 64, (1 << 48) - 1])) for _ in range(300)]
    texts = ODD + [str(a) for a in some] + [a.exploded.upper() for a in some]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    assert {r.ip: r.k for r in df.select("ip", address_key("ip").alias("k")).collect()} == {t: expected_key(t) for t in texts}


def test_join_equals_plain_search(spark):
    rng = random.Random(2)
    around = lambda bits: (0x20010DB8 << 96) + rng.getrandbits(bits)
    ranges = []
    for i in range(200):
        first = around(rng.choice([20, 60, 90]))
        ranges.append((f"{first:032x}", f"{first + rng.getrandbits(rng.choice([1, 16, 70])):032x}", str(i)))
    ranges += [("0" * 32, "f" * 32, "everywhere"), ("f" * 32, "0" * 32, "nowhere")]
    addresses = [around(rng.choice([20, 60, 90])) for _ in range(300)] + [int(r[0], 16) for r in ranges[:200]]
    events = spark.createDataFrame([(str(ipaddress.IPv6Address(a)),) for a in addresses] + [("bad",), (None,)], "ip_address string")
    got = address_range_join(events, spark.createDataFrame(ranges, "first_key string, last_key string, city string"))
    expected = [(str(ipaddress.IPv6Address(a)), r[2]) for a in addresses for r in ranges if r[0] <= f"{a:032x}" <= r[1]]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_mapped_addresses_find_ipv4_ranges(spark):
    geo = spark.createDataFrame([(10, 20, "a"), (20, 10, "b"), (-5, 30, "c")], "start_ip_int bigint, end_ip_int bigint, city string") \
        .selectExpr("*", "city AS region", "city AS country", "city AS timezone")
    events = spark.createDataFrame([("0.0.0.12",), ("::ffff:0.0.0.20",), ("::ffff:0:14",), ("::12",)], "ip_address string")
    assert sorted(r.ip_address for r in address_range_join(events, ipv4_ranges(geo)).collect()) == ["0.0.0.12", "::ffff:0.0.0.20", "::ffff:0:14"]


def test_join_of_repeated_rows_and_without_ranges(spark):
    events = spark.createDataFrame([("::5",), ("::5",), ("",), (None,)], "ip_address string")
    ranges = [("0" * 32, "0" * 31 + "9", "a")] * 2 + [(None, "f" * 32, "b"), ("0" * 32, None, "c")]
    kind = "first_key string, last_key string, city string"
    assert [tuple(r) for r in address_range_join(events, spark.createDataFrame(ranges, kind)).collect()] == [("::5", "a")] * 4
    assert address_range_join(events, spark.createDataFrame([], kind)).collect() == []


def test_join_looks_addresses_up_by_plain_text_functions(spark):
    events = spark.createDataFrame([("::5",)], "ip_address string")
    ranges = spark.createDataFrame([("0" * 32, "0" * 31 + "9", "a")], "first_key string, last_key string, city string")
    plan = address_range_join(events, ranges)._jdf.queryExecution().optimizedPlan().toString()
    lookups = [line for line in plan.splitlines() if "Generate" in line and "_shared" in line]
    assert len(lookups) == 1 and "lambda" not in lookups[0]
