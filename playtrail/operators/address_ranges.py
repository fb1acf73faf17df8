"""Range joins for addresses of both families, by 128-bit keys.

A range is filed under the digits that its first and last address share.  An
address is looked up under its own first digits, once for each number of digits
that occurs, so the join is an equality with the range test behind it.  Ranges
filed under the same digits differ in the next one: without overlaps there are at
most 16 of them, however large the networks are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.ip import address_key
from playtrail.operators.broadcast import broadcast_if_small

PLACE_COLUMNS = ["city", "region", "country", "timezone"]
KEY_DIGITS = 32


def ipv4_ranges(geo: DataFrame) -> DataFrame:
    """An IPv4 range table with its ranges as keys, ``first_key`` and ``last_key``."""
    key = lambda value: F.concat(F.lit("0" * 20 + "ffff"), F.lpad(F.lower(F.hex(value)), 8, "0"))
    return geo.where("start_ip_int BETWEEN 0 AND end_ip_int AND end_ip_int < 4294967296") \
        .select(key("start_ip_int").alias("first_key"), key("end_ip_int").alias("last_key"), *PLACE_COLUMNS)


def _shared_digits(a: Column, b: Column) -> Column:
    """How many leading digits two keys have in common."""
    positions = F.sequence(F.lit(1), F.lit(KEY_DIGITS))
    different = F.filter(positions, lambda i: a.substr(i, F.lit(1)) != b.substr(i, F.lit(1)))
    return F.coalesce(F.get(different, F.lit(0)) - 1, F.lit(KEY_DIGITS))


def address_range_join(events: DataFrame, ranges: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """Pair each event with every range that contains its address, whatever way the address is written.

    ``ranges`` holds ``first_key`` and ``last_key`` (see ``address_key``) and
    further columns, which follow those of the event.  Invalid addresses match nothing.
    """
    filed = ranges.where("first_key <= last_key") \
        .withColumn("_shared", F.left("first_key", _shared_digits(F.col("first_key"), F.col("last_key"))))
    lengths = sorted(r.n for r in filed.select(F.length("_shared").alias("n")).distinct().collect())  # at most 33
    # The key comes from a generator, so that filters on it read it instead of taking the address apart again.
    keyed = events.withColumn("_key", F.explode_outer(F.array(address_key(ip_col)))).where(F.col("_key").isNotNull())
    starts = F.array(*[F.left("_key", F.lit(n)) for n in lengths]).cast("array<string>")
    return keyed.withColumn("_shared", F.explode(starts)).join(broadcast_if_small(filed), "_shared") \
        .where(F.col("_key").between(F.col("first_key"), F.col("last_key"))) \
        .drop("_shared", "_key", "first_key", "last_key")
