"""Streaming results do not depend on how a table is stored, and feed marks stay apart."""

from __future__ import annotations

import datetime as dt

import pytest

from playtrail.plans import streams
from playtrail.streaming.aggregates import session_windows
from playtrail.tables import RAW_SCHEMA
from tests.helpers import rows_of


@pytest.mark.parametrize("name", ["hourly_event_counts_stream", "streaming_sessions"])
def test_a_table_of_many_files_streams_like_a_single_file(spark, small_dir, tmp_path, name):
    spark.read.parquet(f"{small_dir}/raw_logs.parquet").repartition(3).write.parquet(str(tmp_path / "raw_logs.parquet"))
    query = getattr(streams, name)
    expected = rows_of(query(spark, small_dir))
    assert expected and rows_of(query(spark, str(tmp_path))) == expected


def test_events_exactly_one_gap_apart_start_a_new_session(spark):
    start = dt.datetime(2024, 4, 1)
    rows = [("f", i, None, start + dt.timedelta(seconds=s), "login", "ann", None) for i, s in enumerate((0, 1799, 3599))]
    got = sorted(tuple(r) for r in session_windows(spark.createDataFrame(rows, RAW_SCHEMA)).collect())
    ends = [start + dt.timedelta(seconds=s) for s in (3599, 5399)]
    assert got == [("ann", start, ends[0], 2), ("ann", start + dt.timedelta(seconds=3599), ends[1], 1)]
