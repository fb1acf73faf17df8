"""Sessions reported when they close, and matches paired as they stream in."""

from __future__ import annotations

import pytest

from playtrail.plans import streams as st
from playtrail.streaming.aggregates import raw_stream
from playtrail.streaming.closed_sessions import SESSION_SCHEMA, late_rows, report_closed_sessions
from playtrail.streaming.matches import current_matches, follow_matches
from tests.helpers import assert_same, duck_rows, rows_of


@pytest.mark.parametrize("job,sql", [(st.closed_session_reports, st.CLOSED_SESSION_REPORTS_SQL),
                                     (st.match_durations, st.MATCH_DURATIONS_SQL)], ids=["sessions", "matches"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    expected = duck_rows(d, sql)
    assert expected
    assert_same(rows_of(job(spark, d)), expected)


def _in_parts(spark, data_dir, folder, order, cuts):
    """Write the raw table as one file after another and yield after each."""
    raw = spark.read.parquet(f"{data_dir}/raw_logs.parquet").orderBy(*order).toArrow()
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 1])):
        part = raw.slice(int(a * len(raw)), int(b * len(raw)) - int(a * len(raw)))
        spark.createDataFrame(part).coalesce(1).write.mode("append").parquet(f"{folder}/{i}")
        yield raw_stream(spark, f"{folder}/*")


def test_sessions_are_reported_once_across_batches_and_restarts(spark, small_dir, tmp_path):
    before = None
    for raw in _in_parts(spark, small_dir, str(tmp_path / "raw"), ["load_ltz"], [0.3, 0.6, 0.61, 0.9]):
        tables, query = report_closed_sessions(spark, raw, str(tmp_path / "out"))
        query.awaitTermination()
        now = rows_of(tables["reports"].read(SESSION_SCHEMA))
        assert before is None or not before - now
        before = now
    assert_same(before, duck_rows(small_dir, st.CLOSED_SESSION_REPORTS_SQL))
    late = """SELECT * FROM raw_logs WHERE user_login IS NOT NULL
              AND epoch_us(load_ltz) - epoch_us(datetime_iso8601) > 86400000000"""
    assert_same(rows_of(late_rows(tables)), duck_rows(small_dir, late))


def test_a_repeated_batch_changes_nothing(spark, small_dir, tmp_path):
    [raw] = _in_parts(spark, small_dir, str(tmp_path / "raw"), ["load_ltz"], [])
    tables, query = report_closed_sessions(spark, raw, str(tmp_path / "out"))
    query.awaitTermination()
    first = rows_of(tables["reports"].read(SESSION_SCHEMA))
    # Without its commit, Spark runs the last batch again.
    commits = tmp_path / "out" / "checkpoint" / "commits"
    for file in commits.iterdir():
        file.unlink()
    _, query = report_closed_sessions(spark, raw, str(tmp_path / "out"))
    query.awaitTermination()
    assert first and rows_of(tables["reports"].read(SESSION_SCHEMA)) == first


@pytest.mark.parametrize("order", [["load_ltz"], ["user_event", "ip_address"]])
def test_matches_do_not_depend_on_arrival(spark, small_dir, tmp_path, order):
    for raw in _in_parts(spark, small_dir, str(tmp_path / "raw"), order, [0.2, 0.5, 0.8]):
        tables, query = follow_matches(spark, raw, str(tmp_path / "out"))
        query.awaitTermination()
    assert_same(rows_of(current_matches(tables)), duck_rows(small_dir, st.MATCH_DURATIONS_SQL))
