"""Audits of the incremental jobs: what each merge run did, and what is wrong with newly loaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.functions.ip import is_valid_ipv4
from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.geo import ip_range_join
from playtrail.operators.merge import time_bounds
from playtrail.plans.enrichment import ip_value_sql, drop_reasons, enrich
from playtrail.plans.feed import consume, pending
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.tables import MERGE_KEY, RAW_COLUMNS, read_table

MERGE_MINUTES = 4
LATE_MICROS = DAY_MICROS = 86_400 * 1_000_000
REPORT_SCHEMA = ("load_date date, rows bigint, files bigint, repeated_rows bigint, null_logins bigint, null_times bigint, "
                 "null_addresses bigint, invalid_addresses bigint, unplaced_rows bigint, late_rows bigint")


def merge_runs(batch: DataFrame, target: DataFrame, geo: DataFrame, hour_labels: DataFrame,
               minutes: int = MERGE_MINUTES) -> DataFrame:
    """Per merge run, how many of its rows were enriched, inserted, skipped or dropped.

    A run starts every ``minutes`` minutes and takes the rows loaded up to
    then.  It skips a key that the target held at first or that an earlier run
    enriched, since that run left the key in the target.  Runs need not be
    replayed one by one for this: the first run of each key decides.
    """
    step = minutes * 60 * 1_000_000
    run = F.timestamp_micros((F.ceil(F.unix_micros("load_ltz") / step) * step).cast("bigint")).alias("run_time")
    enriched = enrich(batch, geo, hour_labels, keep=("load_ltz",)).groupBy(run, *MERGE_KEY).agg(F.count("*").alias("n"))
    enriched = enriched.withColumn("first_run", F.min("run_time").over(Window.partitionBy(*MERGE_KEY)))
    old, bounds = target.select(*MERGE_KEY), time_bounds(batch, "datetime_iso8601")
    if bounds:
        old = old.where(F.col("game_event_utc").between(*map(F.lit, bounds)))
    marked = enriched.join(old.distinct().withColumn("held", F.lit(True)), MERGE_KEY, "left")
    whole_key = F.col("gamer_name").isNotNull() & F.col("game_event_name").isNotNull()
    skipped = whole_key & (F.col("held").isNotNull() | (F.col("first_run") < F.col("run_time")))
    merged = marked.groupBy("run_time").agg(
        F.sum("n").alias("enriched_rows"), F.sum(F.when(skipped, F.col("n")).otherwise(0)).alias("skipped_rows"))
    dropped = drop_reasons(batch, geo).groupBy(run).agg(F.count("*").alias("dropped_rows"))
    return batch.groupBy(run).agg(F.count("*").alias("pending_rows")) \
        .join(merged, "run_time", "left").join(dropped, "run_time", "left").na.fill(0) \
        .select("run_time", "pending_rows", "dropped_rows", "enriched_rows",
                (F.col("enriched_rows") - F.col("skipped_rows")).alias("inserted_rows"), "skipped_rows")


def load_quality(batch: DataFrame, geo: DataFrame) -> DataFrame:
    """Per UTC date of loading, what is wrong with the rows; a row may count in several columns.

    Equal rows are merged first and then added up per file, so that neither
    distinct count has to hold the rows of a day together.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("load_ltz") / DAY_MICROS).cast("int")).alias("load_date")
    address, valid = F.col("ip_address"), F.coalesce(is_valid_ipv4("ip_address"), F.lit(False))
    faults = {
        "null_logins": F.col("user_login").isNull(), "null_times": F.col("datetime_iso8601").isNull(),
        "null_addresses": address.isNull(), "invalid_addresses": address.isNotNull() & ~valid,
        "late_rows": F.unix_micros("load_ltz") - epoch_micros_ntz("datetime_iso8601") > LATE_MICROS,
    }
    rows = batch.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("n"))
    files = rows.groupBy(day, "log_file_name").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        *[F.sum(F.when(fault, F.col("n")).otherwise(0)).alias(name) for name, fault in faults.items()])
    report = files.groupBy("load_date").agg(
        F.count("*").alias("files"), *[F.sum(c).alias(c) for c in ("rows", "repeated_rows", *faults)])
    unplaced = ip_range_join(batch.where(valid), geo, how="left_anti").groupBy(day).agg(F.count("*").alias("unplaced_rows"))
    return report.join(unplaced, "load_date", "left").na.fill(0) \
        .select(*[field.split()[0] for field in REPORT_SCHEMA.split(", ")])


def merge_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each merge run does with the rows pending for the merge."""
    raw, marks, target, geo, labels = [read_table(spark, data_dir, name) for name in (
        "raw_logs", "feed_marks", "events_enhanced", "geo_ranges", "hour_labels")]
    return merge_runs(pending(raw, marks, "enrich_merge"), target, geo, labels)


def incremental_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a report on the pending rows to the stored reports, then mark the rows as consumed."""
    base = run_dir(spark, "quality_report")
    marks, reports = StoredTable(spark, f"{base}/feed_marks"), StoredTable(spark, f"{base}/reports")
    marks.adopt(f"{data_dir.rstrip('/')}/feed_marks.parquet")
    geo, added = read_table(spark, data_dir, "geo_ranges"), []
    consume(spark, read_table(spark, data_dir, "raw_logs"), marks, "quality_report",
            lambda batch: added.append(reports.append(load_quality(batch, geo))))
    return reports.read(REPORT_SCHEMA, folders=added)


def load_volumes(raw: DataFrame, weeks: int = 4) -> DataFrame:
    """Loaded rows and the median delay of files per UTC date, beside what the same weekday of earlier weeks suggests.

    Medians keep a single odd day from shifting what is expected.  All but the
    first aggregates work on one row per file load or per date.
    """
    day = lambda time: F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    loads = raw.groupBy("log_file_name", "load_ltz").agg(
        F.count("*").alias("n"), F.max(epoch_micros_ntz("datetime_iso8601")).alias("newest"))
    delay = (F.unix_micros("load_ltz") - F.col("newest")) / F.lit(1_000_000.0)
    found = loads.groupBy(day(F.col("load_ltz")).alias("load_date")).agg(
        F.sum("n").alias("loaded_rows"), F.median(delay).alias("delay_seconds"))
    dates = found.agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("all")).select(F.explode("all").alias("load_date"))
    days = dates.join(found, "load_date", "left").withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0)))
    later = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda w: F.date_add("load_date", w * 7))
    expected = days.withColumn("load_date", F.explode(later)).groupBy("load_date").agg(
        F.median("loaded_rows").alias("expected_rows"), F.median("delay_seconds").alias("expected_delay"))
    return days.join(expected, "load_date", "left").select(
        "load_date", "loaded_rows", "delay_seconds", "expected_rows", "expected_delay",
        F.coalesce(F.col("loaded_rows") < F.col("expected_rows") / 2, F.lit(False)).alias("few_rows"),
        F.coalesce(F.col("delay_seconds") > F.col("expected_delay") * 2, F.lit(False)).alias("late_files"))


def load_volume_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with unusually few loaded rows or unusually late files, among all dates."""
    return load_volumes(read_table(spark, data_dir, "raw_logs"))


# -- DuckDB statements of the same results, used by the tests -------------------

_PLACE_SQL = "g.join_key = p.v // 65536 * 65536 AND p.v BETWEEN g.start_ip_int AND g.end_ip_int"


def _pending_sql(consumer: str) -> str:
    return (f"SELECT *, row_number() OVER () AS id, {ip_value_sql('ip_address')} AS v FROM raw_logs WHERE load_ltz > "
            f"(SELECT consumed_through FROM feed_marks WHERE consumer = '{consumer}')")


MERGE_BATCH_AUDIT_SQL = f"""
WITH p AS MATERIALIZED (SELECT *, make_timestamptz(CAST(ceil(epoch_us(load_ltz) / 240000000) * 240000000 AS BIGINT)) AS run
           FROM ({_pending_sql('enrich_merge')})),
e AS (SELECT p.* FROM p JOIN geo_ranges g ON {_PLACE_SQL} WHERE g.timezone IS NOT NULL AND datetime_iso8601 IS NOT NULL),
k AS (SELECT user_login, datetime_iso8601, user_event, min(run) AS first_run FROM e GROUP BY ALL),
t AS (SELECT DISTINCT gamer_name, game_event_utc, game_event_name FROM events_enhanced),
m AS (SELECT e.run, count(*) AS enriched, count(*) FILTER (WHERE t.gamer_name IS NOT NULL OR k.first_run < e.run) AS skipped
      FROM e LEFT JOIN k USING (user_login, datetime_iso8601, user_event)
      LEFT JOIN t ON t.gamer_name = e.user_login AND t.game_event_utc = e.datetime_iso8601 AND t.game_event_name = e.user_event
      GROUP BY e.run)
SELECT p.run AS run_time, count(*) AS pending_rows, count(*) FILTER (WHERE p.id NOT IN (SELECT id FROM e)) AS dropped_rows,
       coalesce(any_value(m.enriched), 0) AS enriched_rows, coalesce(any_value(m.enriched - m.skipped), 0) AS inserted_rows,
       coalesce(any_value(m.skipped), 0) AS skipped_rows
FROM p LEFT JOIN m ON m.run = p.run GROUP BY p.run
"""

INCREMENTAL_QUALITY_REPORT_SQL = f"""
WITH p AS MATERIALIZED ({_pending_sql('quality_report')}),
d AS (SELECT CAST(load_ltz AS DATE) AS load_date, count(*) AS n FROM (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM p) GROUP BY 1)
SELECT CAST(load_ltz AS DATE) AS load_date, count(*) AS rows, count(DISTINCT log_file_name) AS files,
       count(*) - any_value(d.n) AS repeated_rows, count(*) - count(user_login) AS null_logins,
       count(*) - count(datetime_iso8601) AS null_times, count(*) - count(ip_address) AS null_addresses,
       count(ip_address) - count(v) AS invalid_addresses,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_ranges g WHERE {_PLACE_SQL})) AS unplaced_rows,
       count(*) FILTER (WHERE epoch_us(load_ltz) - epoch_us(datetime_iso8601) > 86400000000) AS late_rows
FROM p JOIN d ON d.load_date = CAST(load_ltz AS DATE) GROUP BY 1
"""

LOAD_VOLUME_ALARM_SQL = """
WITH l AS (SELECT log_file_name, load_ltz, count(*) AS n, epoch_us(load_ltz) - epoch_us(max(datetime_iso8601)) AS late
           FROM raw_logs GROUP BY log_file_name, load_ltz),
f AS (SELECT CAST(load_ltz AS DATE) AS d, CAST(sum(n) AS BIGINT) AS n, median(late / 1000000.0) AS late FROM l GROUP BY 1),
a AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM f), (SELECT max(d) FROM f), INTERVAL 1 DAY)) AS DATE) AS d),
v AS (SELECT a.d, coalesce(f.n, 0) AS n, f.late FROM a LEFT JOIN f USING (d)),
e AS (SELECT v.d, median(w.n) AS n, median(w.late) AS late FROM v JOIN v w ON v.d - w.d IN (7, 14, 21, 28) GROUP BY 1)
SELECT v.d, v.n, v.late, e.n, e.late, coalesce(v.n < e.n / 2, false), coalesce(v.late > 2 * e.late, false)
FROM v LEFT JOIN e USING (d)
"""
