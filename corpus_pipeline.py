"""Prepare a training corpus from raw documents in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is stored as Parquet and read
again as the next stage's documents. All but the last keep the columns of `documents`, also further
ones, whatever their names. No documents give an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.llm import compression_quality, credentials, decontamination, online_packing, simhash
from mercalake.llm.text import text_table
from mercalake.session import StoredTables


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad text.

    Null and empty texts get the score of an empty text; repeated rows are judged alike.
    """
    model = compression_quality.fit_quality(docs, text_table(spark, tables_dir, "labels"))
    return docs.where(compression_quality.quality_score(spark, model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without a word (null, empty or white space) are copies of each other: one of them stays.
    """
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; those without a word stay."""
    overlap = decontamination.benchmark_overlap(spark, text_table(spark, tables_dir, "benchmark"), F.col("text"))
    return docs.where(overlap["n_hit"] == 0)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew; null texts stay null."""
    formats = credentials.learn_formats(credentials.labelled_strings(docs))
    clean = docs.withColumn("text", credentials.redacted(formats, F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into token windows of equal length, ready for training.

    A null or empty text is the end-of-document token alone.
    """
    return online_packing.pack_online(docs, online_packing.read_vocabulary())


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; returns the packed pieces with their token ids."""
    tables = StoredTables(spark, "corpus")
    docs = text_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, tables_dir))
    return docs
