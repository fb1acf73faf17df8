"""Differences between two states of a table, and how a copy follows them.

Tables may hold rows more than once.  A change says how many copies of a row
came or went, so the changes work for tables without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, DELETE = "INSERT", "DELETE"


def table_changes(before: DataFrame, after: DataFrame, event: list[str]) -> DataFrame:
    """Rows whose number of copies differs, with ``change_type``, ``is_update`` and ``copies``.

    NULL equals NULL.  ``is_update`` is true where rows of the same ``event``,
    a list of columns, both came and went.  One aggregate compares the states;
    only rows that differ are grouped by event.
    """
    columns = before.columns
    both = before.withColumn("change", F.lit(-1)).union(after.select(*columns).withColumn("change", F.lit(1)))
    changed = both.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")
    same_event = Window.partitionBy(*event)
    return changed.withColumn("is_update", (F.min("change").over(same_event) < 0) & (F.max("change").over(same_event) > 0)) \
        .select(*columns, F.when(F.col("change") > 0, INSERT).otherwise(DELETE).alias("change_type"), "is_update",
                F.abs("change").alias("copies"))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, in any order; NULL equals NULL.

    Each table is summed up where it lies, so no rows are shuffled: their number
    and the sums of two 64-bit hashes of every row.  Tables that differ agree in
    all three only by a chance of about one in 2^128.
    """
    columns = one.columns
    # Hashes pass over NULL, so its places are hashed too.
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return one.agg(F.count("*"), *sums).first() == other.select(*columns).agg(F.count("*"), *sums).first()


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The copy of a table after the changes; an error if it lacks a row that went."""
    columns = copy.columns
    signed = F.when(F.col("change_type") == INSERT, F.col("copies")).otherwise(-F.col("copies"))
    counts = copy.withColumn("n", F.lit(1).cast("bigint")).union(changes.select(*columns, signed)) \
        .groupBy(*columns).agg(F.sum("n").alias("n"))
    lacking = F.raise_error(F.lit("the copy lacks a row that the changes delete")).cast("bigint")
    times = F.when(F.col("n") >= 0, F.col("n")).otherwise(lacking)
    # Most rows stand once; only repeated ones are multiplied.
    return counts.withColumn("n", times).where("n > 0") \
        .withColumn("n", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))).drop("n")
