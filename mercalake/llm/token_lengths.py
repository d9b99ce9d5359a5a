"""Exact histogram of encoded document lengths, and what every context limit would keep.

Documents are reduced to one row per length. Sums over all longer lengths then tell, for every limit,
how many documents exceed it and how many tokens remain when they are cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercalake.llm.online_packing import read_vocabulary
from mercalake.llm.text import text_table
from mercalake.llm.tokens import word_encoder
from mercalake.session import StoredTables

#: Lengths that are summed in one group; the groups' totals are few.
GROUP = 4096


def encoded_length(spark: SparkSession, vocabulary: str, text: Column) -> Column:
    """Number of token ids of a text, without special ones; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary)  # a tokenizer's file, of fixed size

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(shared.value)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in encoder.encode(texts.tolist())], dtype="int64")

    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(length, documents) of a column `length`, one row per length that occurs; nulls are left out."""
    # A filter on the length itself would move below its computation and encode every text once more.
    return lengths.groupBy("length").agg(F.count("length").alias("documents")).where("documents > 0")


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every occurring length taken as a context limit: exact counts, totals and rank.

    documents and tokens: of that very length. longer: documents beyond the limit. kept_tokens: all
    tokens when longer documents are cut at the limit. quantile: share of documents within the limit;
    the q-quantile of the lengths is the first limit whose quantile reaches q. For a limit between two
    lengths, take the next lower row and add `longer` tokens for each step above it.
    """
    counted = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
                               F.floor(F.col("length") / GROUP).alias("group"))
    # Suffix sums in two steps, so that no task sorts all lengths: within groups, then over group totals.
    totals = counted.groupBy("group").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select("group", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "nt"),
                           *(F.sum(c).over(everything).alias(f"{c}_all") for c in "nt"))
    beyond = Window.partitionBy("group").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    within = lambda column: F.coalesce(F.sum(column).over(beyond), F.lit(0))
    return (counted.join(totals, "group")
            .withColumn("longer", within("documents") + F.col("n_above"))
            .withColumn("longer_tokens", within("tokens") + F.col("t_above"))
            .select("length", "documents", "tokens", "longer",
                    (F.col("t_all") - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("kept_tokens"),
                    (1 - F.col("longer") / F.col("n_all")).alias("quantile")))


def document_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lengths of all documents and what each context limit would keep of them."""
    docs = text_table(spark, tables_dir, "documents")
    lengths = docs.select(encoded_length(spark, read_vocabulary(), F.col("text")).alias("length"))
    # Stored, since the limits read it more than once and each reading would encode all texts again.
    return context_limits(StoredTables(spark, "token-lengths").store(length_histogram(lengths)))
