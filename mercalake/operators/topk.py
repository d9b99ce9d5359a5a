"""Ranking within groups and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its group (no gaps, no repeats)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, rank: str | None = None) -> DataFrame:
    """At most `k` rows per group, the first by `order`; `rank` names a column for their place, from 1.

    The filter sits right on the row number, so Spark plans a group limit on both sides
    of the shuffle: each map task forwards at most `k` rows per group, even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    first = df.withColumn("_pos", F.row_number().over(window)).where(F.col("_pos") <= k)
    return first.withColumnRenamed("_pos", rank) if rank else first.drop("_pos")
