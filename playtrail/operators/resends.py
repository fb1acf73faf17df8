"""Events that were sent again with a slightly different time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import epoch_micros_ntz
from playtrail.operators.broadcast import broadcast_if_small

SAME = ["user_login", "user_event", "ip_address"]
TOLERANCE_MICROS = 1_000_000
RESEND_SCHEMA = ("log_file_name string, log_file_row_id bigint, datetime_iso8601 timestamp_ntz, user_login string, "
                 "loaded_file_name string, loaded_row_id bigint, loaded_time timestamp_ntz")


def resends(new: DataFrame, loaded: DataFrame, tolerance_micros: int = TOLERANCE_MICROS) -> DataFrame:
    """New raw rows that repeat a loaded one less than the tolerance earlier or later, each with the nearest such row.

    Login, event and address must be equal; a NULL in them or in the time
    matches nothing.  Times are filed in buckets of the tolerance's length and a
    new row looks into its own and both neighbours, so even a gamer with a
    third of all rows spreads over many keys.
    """
    bucket = lambda time: F.floor(epoch_micros_ntz(time) / F.lit(tolerance_micros))
    keys = ["log_file_name", "log_file_row_id", "datetime_iso8601"]
    asked = new.select(*keys, *SAME).withColumn("near", F.explode(F.sequence(
        bucket("datetime_iso8601") - 1, bucket("datetime_iso8601") + 1)))
    known = loaded.select(*SAME, bucket("datetime_iso8601").alias("near"), F.col("log_file_name").alias("loaded_file_name"),
                          F.col("log_file_row_id").alias("loaded_row_id"), F.col("datetime_iso8601").alias("loaded_time"))
    apart = F.abs(F.timestamp_diff("MICROSECOND", "datetime_iso8601", "loaded_time"))
    nearest = F.min(F.struct(apart.alias("apart"), "loaded_file_name", "loaded_row_id", "loaded_time")).alias("loaded")
    return known.join(broadcast_if_small(asked), [*SAME, "near"]).where(apart < tolerance_micros) \
        .groupBy(*keys, "user_login").agg(nearest).select(*keys, "user_login", "loaded.*").drop("apart")
