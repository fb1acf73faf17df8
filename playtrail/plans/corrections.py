"""Corrections of published data: new places after a geolocation update, and erasure of one gamer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.operators.changes import apply_changes, same_rows, table_changes
from playtrail.operators.geo import ip_range_join
from playtrail.plans.enrichment import enrich, enrichment_sql
from playtrail.plans.feed import INCREMENTAL_ENRICH_MERGE_SQL, adopt_table, merge_pending
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.sources import landing as ld
from playtrail.streaming.ingest import LOG_FILES_SCHEMA
from playtrail.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA, RAW_SCHEMA, read_table

CHANGE_SCHEMA = f"{ENRICHED_SCHEMA}, change_type string, is_update boolean, copies bigint"
EVENT = {"ip_address": "ip_address", "gamer_name": "user_login", "game_event_name": "user_event",
         "game_event_utc": "datetime_iso8601"}


def restate(published: DataFrame, geo: DataFrame, hour_labels: DataFrame) -> DataFrame:
    """The published events with the places and local times of the given ranges.

    Events that no range with a time zone covers keep their old rows.  Equal
    rows appear once.
    """
    published = published.select(*ENRICHED_COLUMNS)
    events = published.select([F.col(c).alias(raw) for c, raw in EVENT.items()]).distinct()
    lineage = {"log_file_name": "string", "log_file_row_id": "bigint", "load_ltz": "timestamp"}
    placed = enrich(events.withColumns({c: F.lit(None).cast(t) for c, t in lineage.items()}), geo, hour_labels)
    timed = F.col("game_event_utc").isNotNull()
    unplaced = ip_range_join(published.where(timed), geo.where(F.col("timezone").isNotNull()), how="left_anti")
    # The three parts share no rows.  Placed events are still grouped from above, so only the others are shuffled again.
    return placed.distinct().union(unplaced.distinct()).union(published.where(~timed).distinct())


def changed_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events whose set of rows differs between two states of the published table."""
    rows = before.select(*ENRICHED_COLUMNS, F.lit(0).alias("state")).union(after.select(*ENRICHED_COLUMNS, F.lit(1)))
    return rows.groupBy(*ENRICHED_COLUMNS).agg(F.min("state").alias("a"), F.max("state").alias("b")) \
        .where("a = b").select(*EVENT).distinct()


def restate_table(table: StoredTable, geo: DataFrame, hour_labels: DataFrame) -> DataFrame:
    """Replace a published table by its restatement; returns its rows before."""
    seen = table.state()
    before = table.read(ENRICHED_SCHEMA, seen)
    table.replace(restate(before, geo, hour_labels), seen)
    return before


def geo_update_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published table by its restatement and list the events that changed."""
    base = run_dir(spark, "restatement")
    table = StoredTable(spark, f"{base}/events_enhanced")
    table.adopt(f"{data_dir.rstrip('/')}/events_enhanced.parquet")
    before = restate_table(table, read_table(spark, data_dir, "geo_ranges"), read_table(spark, data_dir, "hour_labels"))
    StoredTable(spark, f"{base}/changed_events").replace(changed_events(before, table.read(ENRICHED_SCHEMA)))
    return table.read(ENRICHED_SCHEMA)


def _fields(record: Column) -> Column:
    """The values of a JSON object's top-level keys; NULL for anything else."""
    return F.map_values(F.try_variant_get(record, "$", "map<string,variant>"))


def _names(record: Column, login: str) -> Column:
    text = lambda v: (F.schema_of_variant(v) == "STRING") & (F.try_variant_get(v, "$", "string") == login)
    return F.coalesce(F.exists(_fields(record), text), F.lit(False))


def erase_rows(table: StoredTable, schema: str, column: str, value: str) -> DataFrame:
    """Erase the rows with a value from a table; returns the table's rows before."""
    seen = table.state()
    rows = table.read(schema, seen)
    table.replace(rows.where(~F.col(column).eqNullSafe(value)), seen)
    return rows


def erase_gamer(spark: SparkSession, raw: StoredTable, published: StoredTable, files: StoredTable,
                unsearched: StoredTable, login: str) -> DataFrame:
    """Erase a gamer from the raw table, the published table and the landing files; count what went.

    In landing files, JSON objects with the login as the text of a top-level
    key become ``null``, so that later records keep their positions.  Only
    files with such records are written anew.  Files that are not readable
    JSON are listed in ``unsearched``.  Rows that others append in the meantime stay
    as they are.  The folders that the tables consisted of before stay on disk
    until they are removed.
    """
    counts = []
    for name, table, column, schema in (("raw_logs", raw, "user_login", RAW_SCHEMA),
                                        ("events_enhanced", published, "gamer_name", ENRICHED_SCHEMA)):
        rows, found = erase_rows(table, schema, column, login), F.col(column).eqNullSafe(login)
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_before"),
                               F.count_if(found).alias("rows_removed")))
    seen = files.state()
    parsed = ld.parse_bodies(files.read(LOG_FILES_SCHEMA, seen), check_times=False)
    erased = F.transform("records", lambda r: F.when(_names(r, login), F.parse_json(F.lit("null"))).otherwise(r))
    whole = F.when(F.ltrim("body", F.lit(" \t\r\n")).startswith("["), F.to_json(erased)).otherwise(F.lit("null"))
    hit = F.exists("records", lambda r: _names(r, login))
    files.replace(parsed.select("file_name", "landed_at", F.when(hit, whole).otherwise(F.col("body")).alias("body")), seen)
    unsearched.replace(ld.rejected_bodies(parsed).select("file_name", "landed_at", "reason"))
    size = lambda test: F.coalesce(F.sum(F.size(F.filter("records", test))), F.lit(0))
    counts.append(parsed.agg(F.lit("log_files"), size(lambda r: _fields(r).isNotNull()), size(lambda r: _names(r, login))))
    return reduce(DataFrame.union, counts).withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


def gamer_erasure(spark: SparkSession, data_dir: str, login: str = "grindbot_0") -> DataFrame:
    """Erase one gamer's data everywhere, so that no later load brings it back."""
    base = run_dir(spark, "erasure")
    tables = [StoredTable(spark, f"{base}/{name}") for name in ("raw_logs", "events_enhanced", "log_files")]
    for table in tables:
        table.adopt(f"{data_dir.rstrip('/')}/{table.root.rsplit('/', 1)[1]}.parquet")
    return erase_gamer(spark, *tables, StoredTable(spark, f"{base}/unsearched"), login)


def published_change_capture(spark: SparkSession, data_dir: str, login: str = "grindbot_0") -> DataFrame:
    """What a merge, a restatement and an erasure changed in the published table, for copies of it to follow.

    The changes are stored and replayed on a copy of the old state, which must then equal the new one.
    """
    base = run_dir(spark, "change_capture")
    raw, geo, labels = [read_table(spark, data_dir, n) for n in ("raw_logs", "geo_ranges", "hour_labels")]
    published, marks, copy = [adopt_table(spark, f"{base}/{folder}", data_dir, name) for folder, name in (
        ("events_enhanced", "events_enhanced"), ("feed_marks", "feed_marks"), ("copy", "events_enhanced"))]
    before = published.read(ENRICHED_SCHEMA)
    merge_pending(spark, raw, marks, published, geo, labels)
    restate_table(published, geo, labels)
    erase_rows(published, ENRICHED_SCHEMA, "gamer_name", login)
    after = published.read(ENRICHED_SCHEMA)
    changes = StoredTable(spark, f"{base}/changes")
    changes.replace(table_changes(before, after, list(EVENT)))
    seen = copy.state()
    copy.replace(apply_changes(copy.read(ENRICHED_SCHEMA, seen), changes.read(CHANGE_SCHEMA)), seen)
    if not same_rows(copy.read(ENRICHED_SCHEMA), after):
        raise RuntimeError("the changes do not lead from the old state to the new one")
    return changes.read(CHANGE_SCHEMA)


# -- DuckDB statements of the same results, used by the tests -------------------

_EVENTS_SQL = ("(SELECT DISTINCT ip_address, gamer_name AS user_login, game_event_name AS user_event, "
               "game_event_utc AS datetime_iso8601 FROM events_enhanced)")

GEO_UPDATE_RESTATEMENT_SQL = f"""
WITH placed AS MATERIALIZED ({enrichment_sql(_EVENTS_SQL)})
SELECT * FROM placed
UNION
SELECT {', '.join(ENRICHED_COLUMNS)} FROM events_enhanced e
WHERE hash(ip_address, gamer_name, game_event_name, game_event_utc) NOT IN (
  SELECT hash(ip_address, gamer_name, game_event_name, game_event_utc) FROM placed)
"""

_SAME_EVENT_SQL = "PARTITION BY ip_address, gamer_name, game_event_name, game_event_utc"

PUBLISHED_CHANGE_CAPTURE_SQL = f"""
WITH merged AS MATERIALIZED ({INCREMENTAL_ENRICH_MERGE_SQL}),
restated AS MATERIALIZED ({GEO_UPDATE_RESTATEMENT_SQL.replace("events_enhanced", "merged")}),
changed AS (SELECT {', '.join(ENRICHED_COLUMNS)}, sum(n) AS n
            FROM (SELECT *, 1 AS n FROM restated WHERE gamer_name IS DISTINCT FROM 'grindbot_0'
                  UNION ALL SELECT {', '.join(ENRICHED_COLUMNS)}, -1 FROM events_enhanced) GROUP BY ALL HAVING sum(n) <> 0)
SELECT * EXCLUDE (n), CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_type,
       min(n) OVER ({_SAME_EVENT_SQL}) < 0 AND max(n) OVER ({_SAME_EVENT_SQL}) > 0 AS is_update,
       CAST(abs(n) AS BIGINT) AS copies
FROM changed
"""
