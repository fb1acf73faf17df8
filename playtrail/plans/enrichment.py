"""Event enrichment: place, time zone, local time, weekday and part of day.

Plan: raw events -> IP range join (hash join on the /16 network with a
range residual; the range table is broadcast after a size check) ->
per-row time-zone conversion -> broadcast join of the local hour to the
24-row label lookup -> the eleven published columns.  No shuffle is needed
when the range table fits the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.ip import ip_join_key, ip_to_int, is_valid_ipv4
from playtrail.functions.times import day_name, hour_of_day, local_time
from playtrail.operators.geo import ip_range_join, ip_range_join_all_networks
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.sources.lookup import clean_hour_labels
from playtrail.tables import ENRICHED_SCHEMA, GEO_COLUMNS, RAW_COLUMNS, read_table


def enrich(raw: DataFrame, geo: DataFrame, hour_labels: DataFrame, keep: tuple[str, ...] = (),
           locate: Callable[[DataFrame, DataFrame], DataFrame] = ip_range_join) -> DataFrame:
    """Enrich raw events into the eleven published columns, followed by the raw columns in ``keep``.

    Rows with an invalid or NULL address, no containing range, a NULL event
    time or a NULL time zone drop out; overlapping ranges give several rows.
    ``locate`` pairs events with ranges; ``address_range_join`` takes IPv6 too.
    """
    located = locate(raw.select(*RAW_COLUMNS), geo)
    located = located.withColumn("game_event_ltz", local_time("datetime_iso8601", "timezone"))
    labels = F.broadcast(clean_hour_labels(hour_labels))
    # A plain equality makes the optimizer test the local time for NULL within the range join, which
    # would then convert the time for every range that an event is compared with.
    joined = located.join(labels, hour_of_day(located["game_event_ltz"]).eqNullSafe(labels["hour"]), "inner")
    return joined.select(
        F.col("ip_address"),
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        F.col("city"), F.col("region"), F.col("country"),
        F.col("timezone").alias("gamer_ltz_name"),
        F.col("game_event_ltz"),
        day_name(F.col("game_event_ltz")).alias("dow_name"),
        F.col("tod_name"), *keep,
    )


def label_time_of_day(enhanced: DataFrame, hour_labels: DataFrame) -> DataFrame:
    """Label each enriched row with the trimmed part-of-day name of its local hour."""
    labels = F.broadcast(clean_hour_labels(hour_labels))
    e = enhanced.select("gamer_name", "game_event_utc", "game_event_ltz")
    return e.join(labels, hour_of_day(e["game_event_ltz"]) == labels["hour"], "inner") \
        .select("gamer_name", "game_event_utc", "game_event_ltz", "tod_name")


def local_times(raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Local wall-clock time of each geolocated event in its range's zone."""
    located = ip_range_join(raw.select(*RAW_COLUMNS), geo)
    located = located.where(F.col("datetime_iso8601").isNotNull() & F.col("timezone").isNotNull())
    return located.select(
        F.col("user_login").alias("gamer_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        F.col("timezone").alias("gamer_ltz_name"),
        local_time("datetime_iso8601", "timezone").alias("game_event_ltz"),
    )


def drop_reasons(raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Every raw row the enrichment drops, with the first reason that applies.

    Reasons, in order: null_address, invalid_address, no_range, null_time,
    null_zone.  Each test is a broadcast semi or anti join, so raw rows are
    never shuffled and repeats stay repeated.
    """
    cols = ["log_file_name", "log_file_row_id", "load_ltz", "ip_address", "datetime_iso8601"]
    r = raw.select(*cols)
    out_cols = ["log_file_name", "log_file_row_id", "load_ltz", "ip_address", "reason"]
    bad_address = r.where(~F.coalesce(is_valid_ipv4("ip_address"), F.lit(False))).withColumn(
        "reason", F.when(F.col("ip_address").isNull(), F.lit("null_address")).otherwise(F.lit("invalid_address")))
    valid = r.where(is_valid_ipv4("ip_address"))
    no_range = ip_range_join(valid, geo, how="left_anti").withColumn("reason", F.lit("no_range"))
    matched = ip_range_join(valid, geo, how="left_semi")
    null_time = matched.where(F.col("datetime_iso8601").isNull()).withColumn("reason", F.lit("null_time"))
    zoned_geo = geo.where(F.col("timezone").isNotNull())
    null_zone = ip_range_join(matched.where(F.col("datetime_iso8601").isNotNull()), zoned_geo,
                              how="left_anti").withColumn("reason", F.lit("null_zone"))
    parts = [bad_address, no_range, null_time, null_zone]
    out = parts[0].select(*out_cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*out_cols))
    return out


def distinct_addresses(raw: DataFrame) -> DataFrame:
    """Distinct address texts, NULL included once."""
    return raw.select("ip_address").distinct()


def address_values(raw: DataFrame) -> DataFrame:
    return distinct_addresses(raw).select("ip_address", ip_to_int("ip_address").alias("ip_int"))


def address_networks(raw: DataFrame) -> DataFrame:
    return distinct_addresses(raw).select("ip_address", ip_join_key("ip_address").alias("join_key"))


def addresses_in_range(raw: DataFrame, lo: int, hi: int) -> DataFrame:
    """Raw rows whose address value lies in ``[lo, hi]``; invalid addresses never pass."""
    v = ip_to_int("ip_address")
    return raw.select(*RAW_COLUMNS).where(v.between(F.lit(lo), F.lit(hi)))


def publish_replace(spark: SparkSession, df: DataFrame, table_root: str,
                    schema: str = ENRICHED_SCHEMA) -> DataFrame:
    """Replace the table at ``table_root`` with ``df`` and return the committed table."""
    table = StoredTable(spark, table_root)
    table.replace(df)
    return table.read(schema)


# -- runners over a folder of named tables -------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "raw_logs"), read_table(spark, data_dir, "geo_ranges"),
            read_table(spark, data_dir, "hour_labels"))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw event and replace the published enriched table with the result."""
    raw, geo, labels = _inputs(spark, data_dir)
    return publish_replace(spark, enrich(raw, geo, labels), run_dir(spark, "enriched_events"))


def ip_range_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events paired with every containing range of their /16 network."""
    raw, geo, _ = _inputs(spark, data_dir)
    return ip_range_join(raw.select(*RAW_COLUMNS), geo).select(*RAW_COLUMNS, *GEO_COLUMNS)


def ip_range_join_all_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events paired with every containing range, whatever network it is filed under."""
    raw, geo, _ = _inputs(spark, data_dir)
    return ip_range_join_all_networks(raw.select(*RAW_COLUMNS), geo).select(*RAW_COLUMNS, *GEO_COLUMNS)


def time_of_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched target rows labelled with the part-of-day name of their local hour."""
    return label_time_of_day(read_table(spark, data_dir, "events_enhanced"),
                             read_table(spark, data_dir, "hour_labels"))


def convert_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of each geolocated raw event."""
    raw, geo, _ = _inputs(spark, data_dir)
    return local_times(raw, geo)


def day_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-letter weekday of each raw event time."""
    raw = read_table(spark, data_dir, "raw_logs")
    return raw.select("datetime_iso8601", day_name("datetime_iso8601").alias("dow_name"))


def hour_of_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of each raw event time."""
    raw = read_table(spark, data_dir, "raw_logs")
    return raw.select("datetime_iso8601", hour_of_day("datetime_iso8601").alias("hour"))


def ip_to_int_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw address text with its 32-bit value."""
    return address_values(read_table(spark, data_dir, "raw_logs"))


def ip_join_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw address text with its /16 network number."""
    return address_networks(read_table(spark, data_dir, "raw_logs"))


# 181.4.0.0 .. 181.4.255.255, the default range of the range filter.
RANGE_LO = 3036938240
RANGE_HI = 3037003775


def range_predicate(spark: SparkSession, data_dir: str, lo: int = RANGE_LO, hi: int = RANGE_HI) -> DataFrame:
    """Raw rows whose address value lies from ``lo`` to ``hi``, both included; by default in 181.4.0.0/16."""
    return addresses_in_range(read_table(spark, data_dir, "raw_logs"), lo, hi)


def enrichment_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events the enrichment drops, one reason each."""
    raw, geo, _ = _inputs(spark, data_dir)
    return drop_reasons(raw, geo)


def csv_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the hour-label lookup and replace the stored lookup table with it."""
    labels = clean_hour_labels(read_table(spark, data_dir, "hour_labels"))
    return publish_replace(spark, labels, run_dir(spark, "hour_labels"), "hour int, tod_name string")




# -- DuckDB statements of the same results, used by the tests -------------------
# Over views named like the tables.  Zone conversion is timezone(zone,
# timezone('UTC', ts)) and the weekday strftime(ts, '%a').

_OCTET_RE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_VALID_IP_RE = _OCTET_RE + r"(\." + _OCTET_RE + "){3}"


def ip_value_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_VALID_IP_RE}') THEN "
            f"CAST(split_part({col}, '.', 1) AS BIGINT) * 16777216 + "
            f"CAST(split_part({col}, '.', 2) AS BIGINT) * 65536 + "
            f"CAST(split_part({col}, '.', 3) AS BIGINT) * 256 + "
            f"CAST(split_part({col}, '.', 4) AS BIGINT) END")


IP_TO_INT_SQL = f"""
SELECT DISTINCT ip_address, {ip_value_sql('ip_address')} AS ip_int FROM raw_logs
"""

IP_JOIN_KEY_SQL = f"""
SELECT DISTINCT ip_address, ({ip_value_sql('ip_address')}) // 65536 * 65536 AS join_key FROM raw_logs
"""

RANGE_PREDICATE_SQL = f"""
SELECT log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address
FROM raw_logs WHERE ({ip_value_sql('ip_address')}) BETWEEN 3036938240 AND 3037003775
"""

IP_RANGE_JOIN_SQL = f"""
WITH r AS (SELECT *, {ip_value_sql('ip_address')} AS v FROM raw_logs)
SELECT r.log_file_name, r.log_file_row_id, r.load_ltz, r.datetime_iso8601, r.user_event,
       r.user_login, r.ip_address, g.join_key, g.start_ip_int, g.end_ip_int, g.city, g.region,
       g.country, g.timezone
FROM r JOIN geo_ranges g ON g.join_key = r.v // 65536 * 65536 AND r.v BETWEEN g.start_ip_int AND g.end_ip_int
"""

IP_RANGE_JOIN_ALL_BUCKETS_SQL = f"""
WITH r AS (SELECT *, {ip_value_sql('ip_address')} AS v FROM raw_logs)
SELECT r.log_file_name, r.log_file_row_id, r.load_ltz, r.datetime_iso8601, r.user_event,
       r.user_login, r.ip_address, g.join_key, g.start_ip_int, g.end_ip_int, g.city, g.region,
       g.country, g.timezone
FROM r JOIN geo_ranges g ON r.v BETWEEN g.start_ip_int AND g.end_ip_int
"""

_LOCAL_TIME_SQL = "timezone(g.timezone, timezone('UTC', r.datetime_iso8601))"

def enrichment_sql(source: str) -> str:
    """DuckDB statement enriching the rows of relation ``source`` (raw columns)."""
    return f"""
WITH r AS (SELECT *, {ip_value_sql('ip_address')} AS v FROM {source}),
located AS (
  SELECT r.ip_address, r.user_login AS gamer_name, r.user_event AS game_event_name,
         r.datetime_iso8601 AS game_event_utc, g.city, g.region, g.country,
         g.timezone AS gamer_ltz_name, {_LOCAL_TIME_SQL} AS game_event_ltz
  FROM r JOIN geo_ranges g ON g.join_key = r.v // 65536 * 65536
   AND r.v BETWEEN g.start_ip_int AND g.end_ip_int
  WHERE r.datetime_iso8601 IS NOT NULL AND g.timezone IS NOT NULL)
SELECT l.ip_address, l.gamer_name, l.game_event_name, l.game_event_utc, l.city, l.region,
       l.country, l.gamer_ltz_name, l.game_event_ltz, strftime(l.game_event_ltz, '%a') AS dow_name,
       trim(h.tod_name, ' ' || chr(9) || chr(13) || chr(10)) AS tod_name
FROM located l JOIN hour_labels h ON CAST(hour(l.game_event_ltz) AS INTEGER) = h.hour
"""


ENRICHED_EVENTS_SQL = enrichment_sql("raw_logs")

CONVERT_TIMEZONE_SQL = f"""
WITH r AS (SELECT *, {ip_value_sql('ip_address')} AS v FROM raw_logs)
SELECT r.user_login AS gamer_name, r.datetime_iso8601 AS game_event_utc,
       g.timezone AS gamer_ltz_name, {_LOCAL_TIME_SQL} AS game_event_ltz
FROM r JOIN geo_ranges g ON g.join_key = r.v // 65536 * 65536
 AND r.v BETWEEN g.start_ip_int AND g.end_ip_int
WHERE r.datetime_iso8601 IS NOT NULL AND g.timezone IS NOT NULL
"""

TIME_OF_DAY_JOIN_SQL = """
SELECT e.gamer_name, e.game_event_utc, e.game_event_ltz,
       trim(h.tod_name, ' ' || chr(9) || chr(13) || chr(10)) AS tod_name
FROM events_enhanced e JOIN hour_labels h ON CAST(hour(e.game_event_ltz) AS INTEGER) = h.hour
"""

DAY_NAME_SQL = """
SELECT datetime_iso8601, strftime(datetime_iso8601, '%a') AS dow_name FROM raw_logs
"""

HOUR_OF_DAY_SQL = """
SELECT datetime_iso8601, CAST(hour(datetime_iso8601) AS INTEGER) AS hour FROM raw_logs
"""

CSV_LOOKUP_LOAD_SQL = """
SELECT hour, trim(tod_name, ' ' || chr(9) || chr(13) || chr(10)) AS tod_name FROM hour_labels
"""

ENRICHMENT_DROP_AUDIT_SQL = f"""
WITH r AS (SELECT *, {ip_value_sql('ip_address')} AS v FROM raw_logs),
flags AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM geo_ranges g WHERE g.join_key = r.v // 65536 * 65536
            AND r.v BETWEEN g.start_ip_int AND g.end_ip_int) AS has_range,
    EXISTS (SELECT 1 FROM geo_ranges g WHERE g.join_key = r.v // 65536 * 65536
            AND r.v BETWEEN g.start_ip_int AND g.end_ip_int AND g.timezone IS NOT NULL) AS has_zone
  FROM r)
SELECT log_file_name, log_file_row_id, load_ltz, ip_address,
  CASE WHEN ip_address IS NULL THEN 'null_address'
       WHEN v IS NULL THEN 'invalid_address'
       WHEN NOT has_range THEN 'no_range'
       WHEN datetime_iso8601 IS NULL THEN 'null_time'
       ELSE 'null_zone' END AS reason
FROM flags
WHERE ip_address IS NULL OR v IS NULL OR NOT has_range OR datetime_iso8601 IS NULL OR NOT has_zone
"""
