"""Keep one row per key, chosen by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def keep_max(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
             keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key (null equal to null): the row with the greatest `rank` tuple.

    Tuples compare field by field and null is the smallest value, so a non-null value wins
    over null. For "smallest first" orderings pass a negated number. This is an aggregate,
    not a window: it combines map-side before the shuffle, so a key holding a large share
    of the rows does not land whole in one task. Rows equal on the whole rank tuple are
    interchangeable only when they also agree on `keep`; add a final tie-breaker otherwise.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    packed = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)],
                      F.struct(*[F.col(c) for c in keep]).alias("_row"))
    return (df.groupBy(*keys)
            .agg(F.max(packed).alias("_best"))
            .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in keep]))

