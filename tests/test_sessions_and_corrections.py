"""Session reports, audits and corrections against DuckDB statements and plain Python."""

from __future__ import annotations

import json

import duckdb
import pytest

from playtrail.plans import audits, corrections, play
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    (play.session_funnel, play.SESSION_FUNNEL_SQL),
    (play.peak_concurrent_sessions, play.PEAK_CONCURRENT_SESSIONS_SQL),
    (audits.merge_batch_audit, audits.MERGE_BATCH_AUDIT_SQL),
    (audits.incremental_quality_report, audits.INCREMENTAL_QUALITY_REPORT_SQL),
    (corrections.geo_update_restatement, corrections.GEO_UPDATE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(rows_of(job(spark, d)), duck_rows(d, sql))


def test_restating_twice_changes_nothing(spark, small_dir):
    once = corrections.geo_update_restatement(spark, small_dir)
    geo, labels = [spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("geo_ranges", "hour_labels")]
    again = corrections.restate(once, geo, labels)
    assert rows_of(again) == rows_of(once)
    assert corrections.changed_events(once, again).count() == 0


def json_records(body: str) -> list:
    """The objects of a body that is one JSON value without repeated keys."""
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        value = json.loads(body, object_pairs_hook=unique)
    except ValueError:
        return []
    return [r for r in (value if isinstance(value, list) else [value]) if isinstance(r, dict)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_erasure_counts_match_the_files(spark, request, which):
    d = request.getfixturevalue(which)
    bodies = duckdb.sql(f"SELECT body FROM '{d}/log_files.parquet'").fetchall()
    records = [r for (body,) in bodies for r in json_records(body)]
    found = sum("grindbot_0" in [v for v in r.values() if isinstance(v, str)] for r in records)
    got = {r.table_name: tuple(r)[1:] for r in corrections.gamer_erasure(spark, d).collect()}
    assert got["log_files"] == (len(records), found, len(records) - found)
    for table, column in (("raw_logs", "user_login"), ("events_enhanced", "gamer_name")):
        [(n, gone)] = duckdb.sql(f"SELECT count(*), count(*) FILTER ({column} = 'grindbot_0') FROM '{d}/{table}.parquet'").fetchall()
        assert got[table] == (n, gone, n - gone)
