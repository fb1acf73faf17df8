"""Streaming ingest and running aggregates: results, restarts and failed writes."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from playtrail.plans import streams as st
from tests import brute_force as bf
from tests.helpers import assert_same, duck, duck_rows, rows_of


def _expected_ingest(d, drop_seen):
    con = duck(d)
    arrivals = con.execute("SELECT file_name, landed_at, body FROM log_files").fetchall()
    history = {r[0] for r in con.execute("SELECT file_name FROM load_history").fetchall()}
    first = {}
    for name, landed, body in arrivals:
        if name not in first or landed < first[name][0]:
            first[name] = (landed, body)
    seen = set()
    if drop_seen:
        seen = {tuple(r) for r in con.execute(
            "SELECT user_login, datetime_iso8601, user_event FROM raw_logs").fetchall()}
    rows = []
    for name, (landed, body) in first.items():
        if name in history:
            continue
        status, recs = bf.parse_body(body)
        if status == "ok":
            rows += [(landed, r) for r in bf.raw_rows(name, recs)]
    rows.sort(key=lambda x: (x[0], x[1][0], x[1][1]))
    out = collections.Counter()
    for _, r in rows:
        key = (r[4], r[2], r[3])
        if drop_seen and None not in key:
            if key in seen:
                continue
            seen.add(key)
        out[r] += 1
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("drop_seen", [False, True])
def test_ingest_matches_brute_force(spark, request, which, drop_seen):
    d = request.getfixturevalue(which)
    job = st.streaming_dedup_by_key if drop_seen else st.continuous_ingest
    got = job(spark, d)
    stamps = {r.load_ltz for r in got.select("load_ltz").distinct().collect()}
    assert len(stamps) <= 1
    assert_same(rows_of(got.drop("load_ltz")), _expected_ingest(d, drop_seen))


@pytest.mark.parametrize("job,sql", [(st.hourly_event_counts_stream, st.HOURLY_EVENT_COUNTS_STREAM_SQL),
                                     (st.streaming_sessions, st.STREAMING_SESSIONS_SQL)],
                         ids=["hourly", "sessions"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_aggregates_match_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), duck_rows(d, sql))


def _body(user, n):
    return "[" + ",".join(f'{{"user_login": "{user}", "datetime_iso8601": "2024-04-30T10:{i:02d}:00Z"}}'
                          for i in range(n)) + "]"
