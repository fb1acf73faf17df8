"""Plan shapes that matter at scale, and the landing-folder reader."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from playtrail.sources.landing import raw_events, read_landing_files


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_pruned_columns_only(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_logs.parquet")
    plan = _plan(raw.groupBy("log_file_name").agg(F.count(F.lit(1))))
    assert "ReadSchema: struct<log_file_name:string>" in plan


def test_read_landing_folder(spark, tmp_path):
    # Made-up landing files, including names with spaces and plus signs.
    files = {
        "2024/04/26/srv003/181500-003n000123.json": '[{"user_login": "a", "datetime_iso8601": "2024-04-26T18:15:00Z"}]',
        "2024/04/26/srv003/a copy+1.json": '{"user_login": "b"}',
        "top.json": "[]",
    }
    root = tmp_path / "landing"
    for name, body in files.items():
        path = root / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(body, encoding="utf-8")
    got = {r.file_name: r.body for r in read_landing_files(spark, str(root)).collect()}
    assert got == files
    rows = sorted((r.log_file_name, r.log_file_row_id, r.user_login)
                  for r in raw_events(read_landing_files(spark, str(root))).collect())
    assert rows == [("2024/04/26/srv003/181500-003n000123.json", 1, "a"), ("2024/04/26/srv003/a copy+1.json", 1, "b")]
