"""From newly landed files straight to the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators.broadcast import broadcast_if_small
from playtrail.operators.merge import merge_insert_only, time_bounds
from playtrail.operators.resends import RESEND_SCHEMA, resends
from playtrail.plans.enrichment import enrich
from playtrail.plans.feed import adopt_table
from playtrail.plans.loading import raw_events
from playtrail.session import run_dir
from playtrail.sinks.stored_tables import StoredTable
from playtrail.tables import ENRICHED_SCHEMA, MERGE_KEY, RAW_COLUMNS, RAW_MERGE_KEY, RAW_SCHEMA, read_table


def publish_new(new: DataFrame, raw: StoredTable, published: StoredTable, repeated: StoredTable, geo: DataFrame,
                hour_labels: DataFrame) -> None:
    """Add new raw rows to the raw table and their enrichment to the published one, except events sent again.

    Those go to ``repeated``, each with the loaded row that it repeats.  New
    rows are compared with loaded ones, not with each other.
    """
    new = new.persist()
    try:
        found = repeated.read(RESEND_SCHEMA, folders=[repeated.append(resends(new, raw.read(RAW_SCHEMA)))])
        rows = broadcast_if_small(found.select("log_file_name", "log_file_row_id"))
        kept = new.join(rows, ["log_file_name", "log_file_row_id"], "left_anti").select(*RAW_COLUMNS)
        added = raw.read(RAW_SCHEMA, folders=[raw.append(kept)])
    finally:
        new.unpersist()
    merge_insert_only(published, added, MERGE_KEY, ENRICHED_SCHEMA, "game_event_utc", time_bounds(added, "datetime_iso8601"),
                      RAW_MERGE_KEY, lambda rows: enrich(rows, geo, hour_labels))


def publish_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the landing files to the published table, without events that were loaded before with another time."""
    base = run_dir(spark, "publish_new_files")
    raw, published = [adopt_table(spark, f"{base}/{n}", data_dir, n) for n in ("raw_logs", "events_enhanced")]
    publish_new(raw_events(spark, data_dir), raw, published, StoredTable(spark, f"{base}/repeated"),
                read_table(spark, data_dir, "geo_ranges"), read_table(spark, data_dir, "hour_labels"))
    return published.read(ENRICHED_SCHEMA)
