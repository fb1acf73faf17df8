"""Loading landing files into the raw table, and reports over the landing location.

``log_files`` rows are file arrivals ``(file_name, landed_at, body)``.  The
location holds, per file name, only the latest arrival; the bulk load reads
that view, validates each body as a whole, explodes records with their
1-based position and projects the seven raw columns.  Rejected files are
quarantined with their reason and text instead of failing the load.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.jsonfields import json_field_as_text, json_field_time_text
from playtrail.functions.times import epoch_micros_ntz, load_timestamp, parse_iso_timestamp_ntz
from playtrail.session import run_dir
from playtrail.sinks.marks import set_mark
from playtrail.sinks.stored_tables import StoredTable
from playtrail.sources import landing as ld
from playtrail.sources.typed_records import record_fields, typed_records
from playtrail.streaming.ingest import IngestTables, open_tables
from playtrail.tables import RAW_COLUMNS, RAW_SCHEMA, read_table

def backfill(tables: IngestTables, files: DataFrame, marks: StoredTable | None = None, consumer: str | None = None,
             listed: DataFrame | None = None) -> DataFrame:
    """Bulk-load the location, one row per file name, into the raw table, replacing it.

    Rejected files go to the quarantine table with name, reason and text.  The
    load history is replaced too, so that a continuous load over the same
    tables goes on with the files that land later.  When a feed consumer is
    given, its mark starts at the end of the loaded rows, so the backfill
    itself is not pending for it.  ``listed`` may name all files of the
    location; those missing from ``files`` count as loaded and empty.
    """
    seen = tables.raw.state()
    stamp = F.lit(datetime.now(timezone.utc).replace(microsecond=0))
    parsed = ld.parse_bodies(files).cache()
    try:
        outcomes = ld.load_outcomes(parsed, stamp)
        if listed is not None:
            empty = listed.join(parsed, "file_name", "left_anti").withColumn("status", F.lit(ld.STATUS_EMPTY))
            outcomes = outcomes.union(ld.load_outcomes(empty, stamp))
        rows = ld.records_to_raw(ld.explode_records(parsed, ["file_name"]), load_ltz=stamp)
        written = [(t, t.write(df)) for t, df in ((tables.raw, rows), (tables.history, outcomes),
                                                  (tables.quarantine, ld.rejected_bodies(parsed)))]
    finally:
        parsed.unpersist()
    tables.raw.switch(written, dropped=seen.folders)
    loaded = tables.raw.read(RAW_SCHEMA)
    if marks is not None and consumer is not None:
        set_mark(marks, consumer, loaded.agg(F.unix_micros(F.max("load_ltz")).alias("end")).first().end)
    return loaded


# -- runners --------------------------------------------------------------------

def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def backfill_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load every landing file into a fresh raw table and start a feed at its end."""
    base = run_dir(spark, "backfill")
    return backfill(open_tables(spark, f"{base}/tables"), ld.latest_versions(_files(spark, data_dir)),
                    StoredTable(spark, f"{base}/feed_marks"), "enrich_merge")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows of every valid landing file, without writing."""
    return ld.raw_events(ld.latest_versions(_files(spark, data_dir)))


def load_timestamp_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows reduced to their lineage and whole-second load time."""
    return raw_events(spark, data_dir).select("log_file_name", "log_file_row_id", "load_ltz")


def file_scan(spark: SparkSession, data_dir: str, format: str = "text", strip_outer_array: bool = True) -> DataFrame:
    """Each file of the location (latest version per name) as ``file_name, content``.

    ``text`` gives the whole text of every file.  ``json`` gives JSON documents,
    of which arrays are split into their elements with ``strip_outer_array``;
    files that are not exactly one JSON value give no rows.
    """
    if format == "text":
        return ld.scan_whole_files(_files(spark, data_dir))
    if format != "json":
        raise ValueError(f"unknown format {format!r}; use 'text' or 'json'")
    files = ld.latest_versions(_files(spark, data_dir))
    parts = ld.json_elements(files) if strip_outer_array else ld.json_documents(files)
    return parts.select("file_name", F.col("element" if strip_outer_array else "doc").alias("content"))


def json_array_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element of each valid document as JSON text with its 1-based position."""
    return ld.json_elements(ld.latest_versions(_files(spark, data_dir)))


def json_variant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid document whole, as JSON text."""
    return ld.json_documents(ld.latest_versions(_files(spark, data_dir)))


def json_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four known keys of each record as JSON text."""
    return ld.json_field_values(ld.latest_versions(_files(spark, data_dir)))


def cast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text fields of each record as plain unquoted text."""
    recs = ld.json_records(ld.latest_versions(_files(spark, data_dir)))
    return recs.select(F.col("file_name").alias("log_file_name"), F.col("pos").alias("log_file_row_id"),
                       *[json_field_as_text(F.col("record"), c).alias(c)
                         for c in ("user_event", "user_login", "ip_address")])


def cast_timestamp_ntz(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time text of each record and its zone-less timestamp (valid files only)."""
    parsed = ld.parse_bodies(ld.latest_versions(_files(spark, data_dir)))
    recs = ld.explode_records(parsed, ["file_name"])
    text = json_field_time_text(F.col("record"), "datetime_iso8601")
    return recs.select(F.col("file_name").alias("log_file_name"),
                       F.col("pos").alias("log_file_row_id"),
                       text.alias("datetime_text"),
                       parse_iso_timestamp_ntz(text).alias("datetime_iso8601"))


def file_name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded file by its relative name, with how many records it gave."""
    parsed = ld.parse_bodies(ld.latest_versions(_files(spark, data_dir)))
    return parsed.where(F.size("records") > 0).select(
        F.col("file_name").alias("log_file_name"), F.size("records").cast("bigint").alias("records"))


def file_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded record with its 1-based position and event time."""
    return raw_events(spark, data_dir).select("log_file_name", "log_file_row_id", "datetime_iso8601")


def bad_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival whose body cannot be loaded, with the reason; the text is kept aside."""
    rejected = ld.rejected_files(_files(spark, data_dir))
    table = StoredTable(spark, run_dir(spark, "quarantine"))
    table.replace(rejected)
    return table.read(ld.QUARANTINE_SCHEMA).select("file_name", "landed_at", "reason")


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of records across all arrivals, with file and record counts."""
    recs = ld.json_records(_files(spark, data_dir))
    keys = recs.select("file_name", F.explode(F.json_object_keys(F.to_json("record"))).alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("records"))


def load_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file name: arrivals, and whether it is new, loaded or failed before."""
    files = _files(spark, data_dir).groupBy("file_name").agg(F.count(F.lit(1)).alias("versions"))
    hist = read_table(spark, data_dir, "load_history").select("file_name", "status")
    j = files.join(hist, "file_name", "left")
    action = (F.when(F.col("status").isNull(), F.lit("new"))
              .when(F.col("status") == "LOADED", F.lit("already_loaded"))
              .when(F.col("status") == "LOAD_FAILED", F.lit("failed_before")))
    return j.select("file_name", "versions", action.alias("action"))


def file_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid arrival: records, newest event time and how long after it the file landed."""
    parsed = ld.parse_bodies(_files(spark, data_dir)).where(F.col("status") == ld.STATUS_OK)
    times = F.transform("records", lambda r: parse_iso_timestamp_ntz(
        json_field_time_text(r, "datetime_iso8601")))
    out = parsed.select("file_name", "landed_at", F.size("records").cast("bigint").alias("records"),
                        F.array_max(F.filter(times, lambda t: t.isNotNull())).alias("max_event"))
    latency = F.floor((F.unix_micros("landed_at") - epoch_micros_ntz("max_event")) / F.lit(1_000_000))
    return out.withColumn("latency_seconds", latency.cast("bigint"))


def ndjson_lenient_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newline-delimited JSON records of every file (latest version), by line number.

    Skipped lines are written to a report table with file, line and reason.
    """
    rows, skipped = ld.ndjson_records(ld.latest_versions(_files(spark, data_dir)))
    StoredTable(spark, run_dir(spark, "ndjson_skipped")).replace(skipped)
    return rows


def _replace_or_append(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    base = run_dir(spark, f"raw_{mode}")
    table = StoredTable(spark, f"{base}/raw_logs")
    existing = read_table(spark, data_dir, "raw_logs")
    table.adopt(f"{data_dir.rstrip('/')}/raw_logs.parquet")
    new = raw_events(spark, data_dir)
    if mode == "append":
        # The new load time is later than every stored one, even on a clock that lags.
        last = existing.agg(F.max("load_ltz")).first()[0]
        stamp = load_timestamp()
        if last is not None:
            stamp = F.greatest(stamp, F.lit(last) + F.expr("INTERVAL 1 SECOND"))
        new = new.withColumn("load_ltz", stamp)
        table.append(new.select(*RAW_COLUMNS))
    else:
        table.replace(new.select(*RAW_COLUMNS))
    return table.read(RAW_SCHEMA)


def typed_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records of valid files with a column per key; return every key path with its type."""
    base = run_dir(spark, "typed_records")
    records = ld.explode_records(ld.parse_bodies(ld.latest_versions(_files(spark, data_dir))), ["file_name"]).persist()
    try:
        fields = record_fields(records)
        typed_records(records, fields).write.parquet(f"{base}/records")
    finally:
        records.unpersist()
    return fields


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored raw table with a fresh load of the landing files; read it back."""
    return _replace_or_append(spark, data_dir, "replace")


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a fresh load of the landing files to the stored raw table; read it back."""
    return _replace_or_append(spark, data_dir, "append")


LOAD_HISTORY_RECONCILE_SQL = """
SELECT f.file_name, f.versions,
  CASE WHEN h.status IS NULL THEN 'new' WHEN h.status = 'LOADED' THEN 'already_loaded'
       WHEN h.status = 'LOAD_FAILED' THEN 'failed_before' END AS action
FROM (SELECT file_name, count(*) AS versions FROM log_files GROUP BY file_name) f
LEFT JOIN load_history h ON h.file_name = f.file_name
"""
