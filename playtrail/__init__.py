"""playtrail: ingest and enrich game-event logs with Spark.

The library loads JSON log files into a typed raw table with file and row
lineage, tracks new rows with a change feed, geolocates events with an
IP-range join, derives local time, weekday and part of day, and publishes
the result by replacement or insert-only merge.  Around that pipeline it
offers data-quality reports and gamer-activity analytics.

Every job is a DataFrame function; the ``plans`` modules also expose a
``(spark, data_dir)`` runner per job that reads the named Parquet tables
from ``data_dir``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
