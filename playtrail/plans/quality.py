"""Data-quality reports over the raw table and the geolocation ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.ip import NETWORK_SIZE, ip_join_key, is_valid_ipv4, network_of, network_text
from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.broadcast import broadcast_if_small
from playtrail.operators.geo import BLOCK_BITS, explode_networks, ip_range_join
from playtrail.tables import GEO_COLUMNS, RAW_COLUMNS, read_table


def invalid_addresses(raw: DataFrame) -> DataFrame:
    bad = raw.where(F.col("ip_address").isNotNull() & ~is_valid_ipv4("ip_address"))
    return bad.groupBy("ip_address").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows identical in all seven columns (NULL equal to NULL), stored two or more times.

    Nearly all rows stand once.  Their hashes tell so in little memory, and
    only rows whose hash occurs again are compared in full.
    """
    hashed = raw.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("_hash"))
    again = broadcast_if_small(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    return hashed.join(again, "_hash", "left_semi").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def first_loaded_per_event(raw: DataFrame) -> DataFrame:
    """One row per (login, time, event) key: the earliest load, then file name, then row id.

    ``min`` over a struct ordered by those fields is an ordinary aggregate,
    so a key repeated many times is reduced inside each task first.
    """
    order = F.struct("load_ltz", "log_file_name", "log_file_row_id", "ip_address")
    first = raw.groupBy("user_login", "datetime_iso8601", "user_event").agg(F.min(order).alias("f"))
    return first.select(F.col("f.log_file_name").alias("log_file_name"),
                        F.col("f.log_file_row_id").alias("log_file_row_id"),
                        F.col("f.load_ltz").alias("load_ltz"), "datetime_iso8601", "user_event",
                        "user_login", F.col("f.ip_address").alias("ip_address"))


def late_rows(raw: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Rows loaded more than ``threshold_seconds`` after their event time (read as UTC)."""
    diff = F.unix_micros("load_ltz") - epoch_micros_ntz("datetime_iso8601")
    r = raw.where(F.col("datetime_iso8601").isNotNull()).withColumn("_d", diff)
    return r.where(F.col("_d") > F.lit(threshold_seconds * 1_000_000)).select(
        "log_file_name", "log_file_row_id", "load_ltz", "datetime_iso8601", "user_login",
        F.floor(F.col("_d") / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


def file_profiles(raw: DataFrame) -> DataFrame:
    return raw.groupBy("log_file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("load_ltz").alias("loads"),
        F.min("datetime_iso8601").alias("min_event"), F.max("datetime_iso8601").alias("max_event"),
        F.count(F.when(F.col("ip_address").isNull(), F.lit(1))).alias("null_ip"))


def null_rates(raw: DataFrame) -> DataFrame:
    """Missing values per column, computed in one scan and unpivoted to one row per column."""
    aggs = [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in RAW_COLUMNS]
    wide = raw.agg(*aggs, F.count(F.lit(1)).alias("_total"))
    parts = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in RAW_COLUMNS])
    return wide.select(F.explode(parts).alias("p"), "_total").select(
        "p.column_name", "p.null_rows", F.col("_total").alias("total_rows"))


def reloaded_files(raw: DataFrame) -> DataFrame:
    return raw.groupBy("log_file_name").agg(
        F.count_distinct("load_ltz").alias("loads"), F.min("load_ltz").alias("first_load"),
        F.max("load_ltz").alias("last_load")).where(F.col("loads") >= 2)


def uncovered_networks(raw: DataFrame, geo: DataFrame) -> DataFrame:
    """/16 networks of valid addresses that no range covers, with rows and distinct addresses."""
    valid = raw.select("ip_address").where(is_valid_ipv4("ip_address"))
    missed = ip_range_join(valid, geo, how="left_anti")
    return missed.groupBy(ip_join_key("ip_address").alias("join_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ip_address").alias("addresses")) \
        .select("join_key", network_text("join_key").alias("network"), "rows", "addresses")


def network_coverage(raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Per /16 network of valid addresses: rows, rows a range covers, and their share.

    Rows are first counted per distinct address (combined map-side, so a hot
    address is one row), and only those addresses meet the range table.
    """
    addr = raw.where(is_valid_ipv4("ip_address")).groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"))
    covered = ip_range_join(addr.select("ip_address"), geo, how="left_semi").withColumn("hit", F.lit(True))
    flagged = addr.join(covered, "ip_address", "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    per_net = flagged.groupBy(ip_join_key("ip_address").alias("join_key")).agg(
        F.sum("n").alias("rows"), F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias("covered_rows"),
        F.count(F.lit(1)).alias("addresses"), F.count(F.when(hit, F.lit(1))).alias("covered_addresses"))
    return per_net.select("join_key", network_text("join_key").alias("network"), "rows", "covered_rows",
                          (F.col("covered_rows") / F.col("rows")).alias("coverage"), "addresses",
                          "covered_addresses")


def bucket_spills(geo: DataFrame) -> DataFrame:
    """Ranges whose start or end lies outside their ``join_key`` network."""
    outside = (network_of("start_ip_int") != F.col("join_key")) | (network_of("end_ip_int") != F.col("join_key"))
    nets = F.floor(F.col("end_ip_int") / NETWORK_SIZE) - F.floor(F.col("start_ip_int") / NETWORK_SIZE) + 1
    return geo.where(outside).select("join_key", "start_ip_int", "end_ip_int", "city",
                                     nets.cast("bigint").alias("networks"))


def range_overlaps(geo: DataFrame) -> DataFrame:
    """Unordered pairs of distinct range rows whose address intervals intersect.

    Each range is split into the /24 blocks it covers and ranges meet on a
    shared block; a pair is kept only at the block of its first shared
    address, so it is reported once however many blocks it shares.
    """
    # A row's identity is its content plus its index among identical copies,
    # so recomputation always numbers rows the same way.
    copies = Window.partitionBy(*GEO_COLUMNS).orderBy(F.lit(1))
    g = geo.select(*GEO_COLUMNS).withColumn("_dup", F.row_number().over(copies))
    blocks = g.withColumn("_block", F.explode(F.sequence(
        F.shiftright("start_ip_int", BLOCK_BITS), F.shiftright("end_ip_int", BLOCK_BITS))))
    cols = ["start_ip_int", "end_ip_int", "city", "join_key", "region", "country", "timezone", "_dup", "_block"]
    a = blocks.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = blocks.select(*[F.col(c).alias(f"b_{c}") for c in cols])

    def order(side: str):
        # start, end, city with NULL first, then the rest of the row as tie-breakers.
        return F.struct(F.col(f"{side}_start_ip_int"), F.col(f"{side}_end_ip_int"),
                        F.col(f"{side}_city").isNotNull(), F.col(f"{side}_city"),
                        *[F.col(f"{side}_{c}").isNotNull() for c in ("join_key", "region", "country", "timezone")],
                        *[F.col(f"{side}_{c}") for c in ("join_key", "region", "country", "timezone", "_dup")])

    first = F.greatest("a_start_ip_int", "b_start_ip_int")
    last = F.least("a_end_ip_int", "b_end_ip_int")
    pairs = a.join(b, F.col("a__block") == F.col("b__block"))
    pairs = pairs.where((order("a") < order("b")) & (first <= last)
                        & (F.shiftright(first, BLOCK_BITS) == F.col("a__block")))
    return pairs.select("a_start_ip_int", "a_end_ip_int", "a_city", "b_start_ip_int", "b_end_ip_int",
                        "b_city", first.alias("overlap_first"), last.alias("overlap_last"))


# -- runners --------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")


def invalid_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per malformed address text."""
    return invalid_addresses(_raw(spark, data_dir))


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once, identical in every column."""
    return duplicate_rows(_raw(spark, data_dir))


def raw_dedup_by_event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per event key, the first loaded."""
    return first_loaded_per_event(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, threshold: int = 86400) -> DataFrame:
    """Raw events loaded more than ``threshold`` seconds after they happened."""
    return late_rows(_raw(spark, data_dir), threshold)


def rows_per_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, loads, event-time span and missing addresses per loaded file."""
    return file_profiles(_raw(spark, data_dir))


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column."""
    return null_rates(_raw(spark, data_dir))


def reload_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files loaded into the raw table more than once."""
    return reloaded_files(_raw(spark, data_dir))


def unmatched_ip_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """/16 networks with valid addresses that no range covers."""
    return uncovered_networks(_raw(spark, data_dir), read_table(spark, data_dir, "geo_ranges"))


def enrichment_coverage_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid-address rows per /16 network that the range table covers."""
    return network_coverage(_raw(spark, data_dir), read_table(spark, data_dir, "geo_ranges"))


def geo_range_bucket_spill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges reaching outside their /16 ``join_key`` network."""
    return bucket_spills(read_table(spark, data_dir, "geo_ranges"))


def geo_bucket_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range table with one row per range and /16 network it touches."""
    return explode_networks(read_table(spark, data_dir, "geo_ranges").select(*GEO_COLUMNS)) \
        .select(*GEO_COLUMNS)


def geo_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ranges that share addresses."""
    return range_overlaps(read_table(spark, data_dir, "geo_ranges"))


# -- DuckDB statements of the same results, used by the tests -------------------

_VALID = "regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])" \
         "(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')"
_VALUE = ("(CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216 + "
          "CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536 + "
          "CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256 + "
          "CAST(split_part(ip_address, '.', 4) AS BIGINT))")

INVALID_IP_REPORT_SQL = f"""
SELECT ip_address, count(*) AS rows FROM raw_logs
WHERE ip_address IS NOT NULL AND NOT {_VALID} GROUP BY 1
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address,
       count(*) AS copies
FROM raw_logs GROUP BY ALL HAVING count(*) >= 2
"""

RAW_DEDUP_BY_EVENT_KEY_SQL = """
SELECT log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address
FROM (SELECT *, row_number() OVER (PARTITION BY user_login, datetime_iso8601, user_event
                                   ORDER BY load_ltz, log_file_name, log_file_row_id, ip_address NULLS FIRST) AS rn
      FROM raw_logs) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = """
SELECT log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_login,
       CAST(floor((epoch_us(load_ltz) - epoch_us(datetime_iso8601)) / 1000000) AS BIGINT) AS lateness_seconds
FROM raw_logs
WHERE datetime_iso8601 IS NOT NULL AND epoch_us(load_ltz) - epoch_us(datetime_iso8601) > 86400000000
"""

ROWS_PER_FILE_PROFILE_SQL = """
SELECT log_file_name, count(*) AS rows, count(DISTINCT load_ltz) AS loads, min(datetime_iso8601) AS min_event,
       max(datetime_iso8601) AS max_event, count(*) FILTER (WHERE ip_address IS NULL) AS null_ip
FROM raw_logs GROUP BY 1
"""

NULL_RATE_PROFILE_SQL = """
SELECT column_name, null_rows, total_rows FROM (
  SELECT 'log_file_name' AS column_name, count(*) FILTER (WHERE log_file_name IS NULL) AS null_rows, count(*) AS total_rows FROM raw_logs
  UNION ALL SELECT 'log_file_row_id', count(*) FILTER (WHERE log_file_row_id IS NULL), count(*) FROM raw_logs
  UNION ALL SELECT 'load_ltz', count(*) FILTER (WHERE load_ltz IS NULL), count(*) FROM raw_logs
  UNION ALL SELECT 'datetime_iso8601', count(*) FILTER (WHERE datetime_iso8601 IS NULL), count(*) FROM raw_logs
  UNION ALL SELECT 'user_event', count(*) FILTER (WHERE user_event IS NULL), count(*) FROM raw_logs
  UNION ALL SELECT 'user_login', count(*) FILTER (WHERE user_login IS NULL), count(*) FROM raw_logs
  UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address IS NULL), count(*) FROM raw_logs)
"""

RELOAD_DETECTION_SQL = """
SELECT log_file_name, count(DISTINCT load_ltz) AS loads, min(load_ltz) AS first_load, max(load_ltz) AS last_load
FROM raw_logs GROUP BY 1 HAVING count(DISTINCT load_ltz) >= 2
"""

UNMATCHED_IP_BUCKETS_SQL = f"""
WITH r AS (SELECT ip_address, {_VALUE} AS v FROM raw_logs WHERE {_VALID})
SELECT v // 65536 * 65536 AS join_key,
       concat(v // 16777216, '.', (v // 65536) % 256, '.0.0/16') AS network,
       count(*) AS rows, count(DISTINCT ip_address) AS addresses
FROM r WHERE NOT EXISTS (SELECT 1 FROM geo_ranges g WHERE g.join_key = r.v // 65536 * 65536
                          AND r.v BETWEEN g.start_ip_int AND g.end_ip_int)
GROUP BY 1, 2
"""

ENRICHMENT_COVERAGE_BY_NETWORK_SQL = f"""
WITH a AS (SELECT ip_address, {_VALUE} AS v, count(*) AS n FROM raw_logs WHERE {_VALID} GROUP BY ip_address),
f AS (SELECT a.*, EXISTS (SELECT 1 FROM geo_ranges g WHERE g.join_key = a.v // 65536 * 65536
                          AND a.v BETWEEN g.start_ip_int AND g.end_ip_int) AS hit FROM a)
SELECT v // 65536 * 65536 AS join_key, concat(v // 16777216, '.', (v // 65536) % 256, '.0.0/16') AS network,
       sum(n) AS rows, sum(CASE WHEN hit THEN n ELSE 0 END) AS covered_rows,
       sum(CASE WHEN hit THEN n ELSE 0 END) / sum(n) AS coverage,
       count(*) AS addresses, count(*) FILTER (WHERE hit) AS covered_addresses
FROM f GROUP BY 1, 2
"""

GEO_RANGE_BUCKET_SPILL_SQL = """
SELECT join_key, start_ip_int, end_ip_int, city, end_ip_int // 65536 - start_ip_int // 65536 + 1 AS networks
FROM geo_ranges
WHERE start_ip_int // 65536 * 65536 <> join_key OR end_ip_int // 65536 * 65536 <> join_key
"""

GEO_BUCKET_EXPLODE_SQL = """
SELECT n * 65536 AS join_key, start_ip_int, end_ip_int, city, region, country, timezone
FROM geo_ranges, LATERAL unnest(range(start_ip_int // 65536, end_ip_int // 65536 + 1)) AS t(n)
"""

GEO_RANGE_OVERLAPS_SQL = """
WITH g AS (SELECT *, row_number() OVER (ORDER BY start_ip_int, end_ip_int, city NULLS FIRST) AS id
           FROM geo_ranges)
SELECT a.start_ip_int AS a_start_ip_int, a.end_ip_int AS a_end_ip_int, a.city AS a_city,
       b.start_ip_int AS b_start_ip_int, b.end_ip_int AS b_end_ip_int, b.city AS b_city,
       greatest(a.start_ip_int, b.start_ip_int) AS overlap_first, least(a.end_ip_int, b.end_ip_int) AS overlap_last
FROM g a JOIN g b ON a.id < b.id AND a.start_ip_int <= b.end_ip_int AND b.start_ip_int <= a.end_ip_int
"""
