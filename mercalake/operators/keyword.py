"""Keyword search as a token join: every token of a key must occur in the text.

A `contains` predicate would be a nested loop over (key, post) pairs and would match
`Brand#1` inside `Brand#17`. Instead each key picks one anchor token, the one fewest
documents hold, and documents are joined to keys on that token only; the remaining
tokens are then checked per candidate pair with `array_except`. A token shared by many
keys (a product line name) is therefore never the join key unless nothing rarer exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from mercalake.operators.topk import top_k_per_group
from mercalake.session import StoredTables


def _match_sets(docs: DataFrame, doc_tokens: str, sets: DataFrame, tables: StoredTables) -> DataFrame:
    """The docs with a column `_set` for each of the distinct word sets `_set` that they hold.

    The sets and their anchors are stored, so that Spark knows their real size: a few names are sent to
    the docs, instead of every doc being shuffled once per word. All docs with a token array match the
    empty set. Docs and sets that are null match nothing.
    """
    sets = tables.store(sets)
    exploded = docs.select("*", F.explode(F.array_distinct(doc_tokens)).alias("_tok"))
    set_words = sets.select("_set", F.explode("_set").alias("_tok"))

    # Document frequency of the tokens that sets use (a semi join keeps the aggregate small).
    frequency = (exploded.select("_tok").join(set_words.select("_tok").distinct(), "_tok", "left_semi")
                 .groupBy("_tok").agg(F.count(F.lit(1)).alias("_df")))
    anchors = tables.store(set_words.join(frequency, "_tok", "left").groupBy("_set")
                           .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)).alias("df"), F.col("_tok").alias("tok")))
                                .getField("tok").alias("_tok")))

    matched = (exploded.join(anchors, "_tok").where(F.size(F.array_except("_set", doc_tokens)) == 0)
               .select(*docs.columns, "_set"))
    if sets.where(F.size("_set") == 0).isEmpty():
        return matched
    return matched.unionByName(docs.where(F.col(doc_tokens).isNotNull())
                               .withColumn("_set", F.array().cast("array<string>")))


def match_keys(docs: DataFrame, doc_tokens: str, keys: DataFrame, key_cols: Sequence[str],
               key_tokens: str) -> DataFrame:
    """(key, doc) pairs where the doc's tokens include every token of the key.

    `docs` holds a token array column `doc_tokens`; `keys` holds `key_cols` and a token
    array `key_tokens`. Returns the doc columns plus `key_cols`. A key without tokens matches
    every doc. Keys with the same words share one search.
    """
    tables = StoredTables(docs.sparkSession, "keyword-search")
    keys = tables.store(keys.select(*key_cols, F.sort_array(F.array_distinct(key_tokens)).alias("_set")))
    return _match_sets(docs, doc_tokens, keys.select("_set").distinct(), tables).join(keys, "_set").drop("_set")


def newest_matches(docs: DataFrame, doc_tokens: str, keys: DataFrame, key_cols: Sequence[str],
                   key_tokens: str, newest: Sequence[str], k: int, tables: StoredTables | None = None) -> DataFrame:
    """At most `k` matching docs per key, those greatest in the columns `newest` (say time, then id).

    `newest` must tell all docs apart. Keys with the same words share one search. Both inputs are
    stored first, so that words are cut once and texts are only read for the docs that are kept. With
    `tables`, the caller can remove what was stored once the matches are read.
    """
    tables = tables or StoredTables(docs.sparkSession, "keyword-search")
    docs = tables.store(docs)
    keys = tables.store(keys.select(*key_cols, F.sort_array(F.array_distinct(key_tokens)).alias("_set")))
    matched = _match_sets(docs.select(*newest, doc_tokens), doc_tokens, keys.select("_set").distinct(), tables)
    kept = top_k_per_group(matched.drop(doc_tokens), ["_set"], [F.col(c).desc() for c in newest], k)
    found = kept.select("_set", *(F.col(c).alias(f"_{c}") for c in newest))
    same_doc = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in newest))
    return (found.join(docs.drop(doc_tokens), same_doc).join(keys, "_set")
            .drop("_set", *(f"_{c}" for c in newest)))
