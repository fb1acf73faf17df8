"""Exact duplicates: one 128-bit hash per text, with the bytes compared inside groups.

Texts are equal when they are identical once ASCII white space is deleted.
Each text is reduced to an MD5 digest, so grouping moves a few dozen bytes per
document.  To exclude collisions, the distinct texts of each digest are
counted; copies collapse before that shuffle, so a text that a third of all
documents share costs one row per task.  Only where one digest covers
different texts does the text itself become part of the group key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.storage import stored
from playtrail.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Assign every document to the group of documents with an equal text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  The document with the longest original text stays, and the
    smallest id among equally long ones.  Empty and NULL texts form one
    group.  Rows that repeat an id share its fate, so either all or none of
    them are kept; a row without an id is kept only if its group has no ids,
    and ``keep_id`` is then NULL.  Other columns of ``docs`` are ignored.
    """
    text = F.col(text_col)
    read = docs.select(F.col(id_col).alias("doc_id"), F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
                       without_white_space(text).alias("body"))
    read = read.withColumn("hash", content_hash(F.col("body")))
    collided = (read.groupBy("hash", "body").agg(F.lit(1).alias("one"))
                .groupBy("hash").agg(F.count("*").alias("n_texts"))
                .where("n_texts > 1").select("hash", F.lit(True).alias("collided")))
    # Stored first, so that Spark knows its size: the usual empty table needs no shuffle of the texts.
    keyed = read.join(stored(collided, "collided-hashes"), "hash", "left").select(
        "doc_id", "n_chars", "hash", F.when(F.col("collided"), F.col("body")).otherwise("").alias("told_apart_by"),
        F.sha2("body", 256).alias("text_sha256"))
    # Two plain aggregates instead of a minimum over a struct, which would sort.
    groups = (keyed.groupBy("hash", "told_apart_by", "n_chars")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
              .groupBy("hash", "told_apart_by")
              .agg(F.max_by("first_id", "n_chars").alias("keep_id"), F.sum("n").alias("group_size")))
    return keyed.join(groups, ["hash", "told_apart_by"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one per group of equal texts, with all their columns."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group, the surviving document and the digest of every document."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
