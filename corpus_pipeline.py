"""Corpus preparation: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.llm.decontamination import cut_passages
from playtrail.llm.exact_dedup import drop_exact_duplicates
from playtrail.llm.packing import packed_sequences
from playtrail.llm.simhash_dedup import drop_near_duplicates
from playtrail.llm.storage import stored
from playtrail.llm.toxicity import drop_toxic
from playtrail.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same text."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return cut_passages(docs, read_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents, as they are now, into training sequences with their contents."""
    return packed_sequences(docs, contents=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, in order, to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
