"""The hour-of-day label lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import trim_label

HOUR_LABEL_SCHEMA = "hour int, tod_name string"


def read_hour_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``hour, tod_name`` CSV with a header (spaces after commas, CRLF ends allowed)."""
    raw = (spark.read.schema(HOUR_LABEL_SCHEMA).option("header", True)
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return clean_hour_labels(raw)


def clean_hour_labels(labels: DataFrame) -> DataFrame:
    """Trim surrounding white space from labels, keep inner spaces and case.

    Only hours 0..23 are kept; the lookup is unique on hour, so the result
    has at most 24 rows and is always safe to broadcast.
    """
    return labels.select(F.col("hour").cast("int").alias("hour"),
                         trim_label(F.col("tod_name")).alias("tod_name")) \
        .where(F.col("hour").between(0, 23))
