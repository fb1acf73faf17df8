"""Sessions, retention, sketches and components against exact computations."""

from __future__ import annotations

import collections
import datetime as dt
import ipaddress
import re

import pytest

from playtrail.operators.components import connected_components
from playtrail.operators.sessions import sessionize
from playtrail.plans import behaviour as bh
from tests.helpers import assert_same, duck, duck_rows, rows_of

CASES = [
    (bh.gamer_sessions, bh.GAMER_SESSIONS_SQL),
    (bh.session_length_stats, bh.SESSION_LENGTH_STATS_SQL),
    (bh.retention_cohorts, bh.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), duck_rows(d, sql))


def test_sessions_across_many_chunks(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 0)
    rows = [("bot", t0 + dt.timedelta(minutes=20 * i)) for i in range(200)]      # one long session
    rows += [("bot", t0 + dt.timedelta(days=5)), ("bot", t0 + dt.timedelta(days=5))]  # repeated row
    rows += [("p", t0), ("p", t0 + dt.timedelta(seconds=1799)), ("p", t0 + dt.timedelta(seconds=3599)),
             ("p", t0 + dt.timedelta(seconds=5399)), ("p", t0 + dt.timedelta(seconds=7200)),
             (None, t0), ("q", None)]
    df = spark.createDataFrame(rows, "u string, t timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "u", "t", 1800, chunk_seconds=600).collect())
    assert got == sorted([
        ("bot", t0, t0 + dt.timedelta(minutes=20 * 199), 200),
        ("bot", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5), 2),
        ("p", t0, t0 + dt.timedelta(seconds=1799), 2),
        ("p", t0 + dt.timedelta(seconds=3599), t0 + dt.timedelta(seconds=3599), 1),
        ("p", t0 + dt.timedelta(seconds=5399), t0 + dt.timedelta(seconds=5399), 1),
        ("p", t0 + dt.timedelta(seconds=7200), t0 + dt.timedelta(seconds=7200), 1),
    ])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck(d).execute(
        "SELECT CAST(datetime_iso8601 AS DATE), count(DISTINCT user_login) FROM raw_logs "
        "WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL GROUP BY 1").fetchall())
    approx = {r.event_date: r.approx_gamers for r in bh.daily_active_gamers_approx(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v

    lengths = sorted(x[0] for x in duck(d).execute(
        f"SELECT (epoch_us(session_end) - epoch_us(session_start)) / 1e6 FROM ({bh.GAMER_SESSIONS_SQL})").fetchall())
    got = {r.q: r.seconds for r in bh.session_length_quantiles_approx(spark, d).collect()}
    import math
    for q in bh.QUANTILES:
        k = max(1, math.ceil(q * len(lengths)))
        want = lengths[k - 1]
        assert abs(got[q] - want) <= 0.05 * want + 1e-9, (q, got[q], want)

    n, counts = duck(d).execute("SELECT count(*) FROM raw_logs").fetchall()[0][0], dict(duck(d).execute(
        "SELECT user_login, count(*) FROM raw_logs WHERE user_login IS NOT NULL GROUP BY 1").fetchall())
    hh = {r.user_login: r.approx_rows for r in bh.heavy_hitter_gamers_approx(spark, d).collect()}
    for login, c in counts.items():
        if c >= 0.01 * n:
            assert login in hh and abs(hh[login] - c) <= 0.01 * c
        if c < 0.009 * n:
            assert login not in hh


def _components_brute(d):
    rows = duck(d).execute("SELECT DISTINCT ip_address, user_login FROM raw_logs "
                           "WHERE user_login IS NOT NULL AND ip_address IS NOT NULL").fetchall()
    valid = re.compile(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}")
    by_ip = collections.defaultdict(set)
    for ip, login in rows:
        if valid.fullmatch(ip) and ip.isascii():
            by_ip[ip].add(login)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for logins in by_ip.values():
        if 2 <= len(logins) <= 50:
            first, *rest = sorted(logins)
            for other in rest:
                parent[find(other)] = find(first)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = collections.Counter()
    for members in groups.values():
        if len(members) >= 2:
            cid = min(members, key=lambda s: s.encode("utf-8"))
            for m in members:
                out[(m, cid, len(members))] += 1
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_account_components(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(rows_of(bh.account_sharing_components(spark, d)), _components_brute(d))


def test_components_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert len(got) == 61 and set(got.values()) == {"n000"}
    _ = ipaddress
