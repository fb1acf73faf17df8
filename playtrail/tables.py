"""Named input tables and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = [
    "log_file_name", "log_file_row_id", "load_ltz", "datetime_iso8601",
    "user_event", "user_login", "ip_address",
]

RAW_SCHEMA = (
    "log_file_name string, log_file_row_id bigint, load_ltz timestamp, "
    "datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string"
)

GEO_COLUMNS = ["join_key", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone"]

ENRICHED_COLUMNS = [
    "ip_address", "gamer_name", "game_event_name", "game_event_utc", "city", "region",
    "country", "gamer_ltz_name", "game_event_ltz", "dow_name", "tod_name",
]

ENRICHED_SCHEMA = (
    "ip_address string, gamer_name string, game_event_name string, "
    "game_event_utc timestamp_ntz, city string, region string, country string, "
    "gamer_ltz_name string, game_event_ltz timestamp_ntz, dow_name string, tod_name string"
)

MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]
# The same columns in raw rows, which the enrichment takes over unchanged.
RAW_MERGE_KEY = ["user_login", "datetime_iso8601", "user_event"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
