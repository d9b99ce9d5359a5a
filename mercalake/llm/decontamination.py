"""Find passages of benchmark items in documents by a Wu-Manber search over words.

All windows of ten consecutive item words are searched for at once. A table of word pairs says how
far the search may jump ahead; only where it allows no jump are the windows that end in that pair
compared word by word. Most of a document is never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import text_table, word_bytes

WINDOW = 10
#: Item text searched for in one pass; a larger benchmark set takes further passes over the documents.
PASS_BYTES = 2_000_000

FOUND = "struct<n_words: bigint, n_hit: bigint, hits: array<int>, items: array<string>>"


def index_items(items: list[tuple[str, str]]) -> list[tuple[int, dict, dict]]:
    """(length, shifts, endings) for each window length: ten words, or all words of a shorter item.

    `shifts` tells for a word pair how many words its nearest place in any window lies before the
    window's end; `endings` lists the windows that end in a pair by their first pair.
    """
    indexes: dict[int, tuple[int, dict, dict]] = {}
    for item, text in items:
        words = tuple(word_bytes(text))
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            window = words[start:start + length]
            _, shifts, endings = indexes.setdefault(length, (length, {}, {}))
            block = min(2, length)
            for end in range(block, length + 1):
                pair = window[end - block:end]
                shifts[pair] = min(shifts.get(pair, length), length - end)
            same_ends = endings.setdefault(window[-block:], {}).setdefault(window[:block], {})
            same_ends.setdefault(window, set()).add(item)
    return list(indexes.values())


def occurrences(index: tuple[int, dict, dict], words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
    """First word and items of every window found in the words."""
    length, shifts, endings = index
    block = min(2, length)
    jump, at, n = length - block + 1, length, len(words)
    while at <= n:
        pair = tuple(words[at - block:at])
        shift = shifts.get(pair, jump)
        if shift:
            at += shift
            continue
        start = at - length
        candidates = endings[pair].get(tuple(words[start:start + block]))
        if candidates:
            items = candidates.get(tuple(words[start:at]))
            if items:
                yield start, items
        at += 1


def search(indexes: list[tuple[int, dict, dict]], text: str | None, earlier: dict | None = None) -> dict:
    """Words, hit words and found items of a text, joined with what an earlier pass found.

    `hits` holds the hit stretches as first word, end, first word, end, and so on.
    """
    words = word_bytes(text)
    found = set(earlier["items"]) if earlier else set()
    marks = bytearray(len(words))
    stretches = list(earlier["hits"]) if earlier else []
    for start, end in zip(stretches[::2], stretches[1::2]):
        marks[start:end] = b"\1" * (end - start)
    for index in indexes:
        for start, items in occurrences(index, words):
            marks[start:start + index[0]] = b"\1" * index[0]
            found |= items
    hits, at = [], marks.find(1)
    while at >= 0:
        end = marks.find(0, at)
        end = len(marks) if end < 0 else end
        hits += [at, end]
        at = marks.find(1, end)
    return {"n_words": len(words), "n_hit": marks.count(1), "hits": hits, "items": sorted(found)}


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in portions of at most PASS_BYTES; items without a text have no words to find."""
    portion, size = [], 0
    rows = (benchmark.where(F.col("text").isNotNull())
            .select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"))
    for row in rows.toLocalIterator():
        if portion and size + len(row["text"]) > PASS_BYTES:
            yield portion
            portion, size = [], 0
        portion.append((row["item"], row["text"]))
        size += len(row["text"])
    yield portion


def _finder(indexes: Broadcast):
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series, *earlier: pd.DataFrame) -> pd.DataFrame:
        past = earlier[0].to_dict("records") if earlier else [None] * len(texts)
        return pd.DataFrame([search(indexes.value, *row) for row in zip(texts, past)],
                            columns=["n_words", "n_hit", "hits", "items"])

    return find


def benchmark_overlap(spark: SparkSession, benchmark: DataFrame, text: Column) -> Column:
    """Column of struct (n_words, n_hit, hits, items) telling where a text repeats benchmark items.

    A null text has no words. Items that share a window are all found; an item without an id is
    found under an empty one, and one that occurs in several rows counts once.
    """
    result: tuple[Column, ...] = ()
    for portion in _passes(benchmark):
        shared = spark.sparkContext.broadcast(index_items(portion))  # bounded by PASS_BYTES
        result = (_finder(shared)(text, *result),)
    return result[0]


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from.

    items_sha256 is the digest of the found items' ids, sorted and joined by commas.
    """
    docs = text_table(spark, tables_dir, "documents")
    overlap = benchmark_overlap(spark, text_table(spark, tables_dir, "benchmark"), F.col("text"))
    return (docs.select("doc_id", overlap.alias("found"))
            .select("doc_id", "found.n_words", "found.n_hit",
                    F.size("found.items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("found.n_hit") > 0).alias("contaminated")))
