"""Phrases whose words stand together far more often than by chance, from word indexes over shards.

Each shard of a language gets an index of its words in both reading directions: for every word, in the
order of what follows it, the word before, and the same for the text read backwards. A phrase is a range
in both orders. Splitting a range by the words next to it extends the phrase to the left or right, with the
exact count of each extension, and gives the ranges of the longer phrases. Counts are added up over shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.llm.text import text_table
from mercalake.operators.topk import top_k_per_group
from mercalake.session import StoredTables

LONGEST = 5
#: Words of one language that share an index.
SHARD_WORDS = 250_000
#: Bits of the table that tells which words and pairs may be frequent; 8 MB at any corpus size.
#: The fuller it is, the more rare phrases are counted in vain.
FILTER_BITS = 1 << 26

_BREAK = "."  # stands for a break between pieces; no word holds it
# An index takes some megabytes. Parquet usually looks at sizes only every hundred rows, and would put a whole
# file of them into one page, which readers and writers hold in memory at once.
_FEW_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1, "parquet.block.size": 4 << 20}
_INDEX = "lang string, words bigint, vocabulary array<string>, before binary, after binary"


def _order(ids: np.ndarray) -> np.ndarray:
    """Places of a circular text by the words from there on, as many as tell all phrases apart."""
    rank, reach = ids.astype(np.int64), 1
    while reach <= LONGEST:
        bits = max(1, int(rank.max()).bit_length())
        key, parts = rank, 63 // bits
        for part in range(1, parts):
            key = key << bits | np.roll(rank, -reach * part)
        order = np.argsort(key)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(False, np.diff(key[order]) > 0))
        reach *= parts
    return order


def _sorted_places(values: np.ndarray) -> np.ndarray:
    """Places by value, then by place; sorting both packed into one number is the fastest way."""
    bits = len(values).bit_length()
    if len(values) and int(values.max()).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values.astype(np.int64) << bits | np.arange(len(values))) & ((1 << bits) - 1)


def neighbour_columns(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each place, in text order of what follows; and the same of the text read backwards."""
    narrow = ids.astype(np.min_scalar_type(int(ids.max())))
    mirrored = narrow[::-1]
    return narrow[_order(narrow) - 1], mirrored[_order(mirrored) - 1]


@dataclass
class Phrases:
    """Phrases of one length: their words (a row each), count, and where their ranges start in both orders."""

    words: np.ndarray
    count: np.ndarray
    starts: list[np.ndarray]  # 0: ordered by what follows; 1: by what precedes

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], self.count[keep], [start[keep] for start in self.starts])


class PhraseIndex:
    """Both neighbour columns of a shard; word 0 is the break between pieces."""

    def __init__(self, before: np.ndarray, after: np.ndarray) -> None:
        self.columns = [before, after]
        self.totals = np.bincount(before)
        self.first = np.cumsum(self.totals) - self.totals
        self._moved: dict[int, np.ndarray] = {}

    def words(self) -> Phrases:
        ids = np.arange(1, len(self.totals))
        return Phrases(ids[:, None], self.totals[1:], [self.first[1:], self.first[1:]])

    def moved(self, side: int) -> np.ndarray:
        """Where each place comes when its text starts a word earlier: equal words keep their order."""
        if side not in self._moved:
            self._moved[side] = np.empty(len(self.columns[side]), dtype=np.int64)
            self._moved[side][_sorted_places(self.columns[side])] = np.arange(len(self.columns[side]))
        return self._moved[side]

    def extend(self, phrases: Phrases, right: bool, last: bool = False) -> tuple[Phrases, np.ndarray]:
        """Every longer phrase with one more word on the given side, and that word; the `last` ones can't be extended."""
        side = int(right)
        sizes = phrases.count
        of = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = phrases.starts[side][of] + inside
        key = of * len(self.totals) + self.columns[side][places]
        order = _sorted_places(key)
        opens = np.flatnonzero(np.diff(key[order], prepend=-1))
        chosen = order[opens]  # the first place of each new phrase in its old range
        parent, word = of[chosen], self.columns[side][places[chosen]].astype(np.int64)
        starts = []
        if not last:
            # In the other order the range is split by the new word, smaller words first.
            split = phrases.starts[1 - side][parent] + opens - (np.cumsum(sizes) - sizes)[parent]
            starts = [self.moved(side)[places[chosen]], split][::1 - 2 * side]
        words = [phrases.words[parent], word[:, None]]
        longer = Phrases(np.hstack(words if right else words[::-1]), np.diff(opens, append=len(order)), starts)
        return longer.where(word > 0), word[word > 0]


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An index for every SHARD_WORDS words of a language that a task reads."""
    waiting: dict[str, list[pa.Array]] = {}

    def index(lang: str) -> pa.RecordBatch:
        encoded = pa.concat_arrays(waiting.pop(lang)).dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        ids = encoded.indices.to_numpy(zero_copy_only=False)
        at = vocabulary.index(_BREAK)
        vocabulary[at] = vocabulary[0]  # the break becomes word 0
        ids = np.where(ids == at, 0, np.where(ids == 0, at, ids))
        ids = ids[(ids > 0) | (np.roll(ids, 1) > 0)] if ids.any() else ids[:1]
        columns = [column.astype("<u4").tobytes() for column in neighbour_columns(ids)]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([np.count_nonzero(ids)]), pa.array([vocabulary[1:]], pa.list_(pa.string())), *(pa.array([column], pa.binary()) for column in columns)],
            ["lang", "words", "vocabulary", "before", "after"])

    for batch in batches:
        text = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        text = pc.binary_join_element_wise(pc.replace_substring_regex(text, r"[.,;:!?\n-\r]", " . "), " .", "")
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = pc.list_flatten(pc.ascii_split_whitespace(pc.filter(text, pc.equal(batch["lang"], lang))))
            waiting.setdefault(lang, []).append(pc.filter(words, pc.not_equal(words, "")))
            if sum(map(len, waiting[lang])) >= SHARD_WORDS:
                yield index(lang)
    for lang in list(waiting):
        yield index(lang)


def _counter(shortest: int, longest: int, filters: list[Broadcast], named: bool):
    """Counts phrases of the given lengths in every index, leaving out those with a word or pair surely too rare.

    `filters` tell which words, and which pairs, may be frequent. Phrases come by name, or else by a number of
    32 bits that few of them share.
    """
    def may_be_frequent(length: int, keys: np.ndarray) -> np.ndarray:
        if len(filters) < length:
            return np.ones(len(keys), dtype=bool)
        at = keys % np.uint64(FILTER_BITS)
        return (filters[length - 1].value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def keys_of(hashes: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(phrases), dtype=np.uint64)
        for column in phrases.T:
            keys = (keys ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        return keys

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                lang, vocabulary = batch["lang"][at].as_py(), batch["vocabulary"][at].values
                hashes = np.array([0] + [xxhash.xxh64_intdigest(f"{lang} {word}") for word in vocabulary.to_pylist()], dtype=np.uint64)
                index = PhraseIndex(*(np.frombuffer(batch[name][at].as_buffer(), "<u4") for name in ("before", "after")))
                found = index.words()
                usual = may_be_frequent(1, keys_of(hashes, np.arange(len(hashes))[:, None]))
                found = found.where(usual[found.words[:, 0]])
                for length in range(1, longest + 1):
                    if length > 1:
                        right = length % 2 == 0  # to the right and to the left in turn
                        found, added = index.extend(found, right, length == longest)
                        found = found.where(usual[added] & may_be_frequent(2, keys_of(hashes, found.words[:, -2:] if right else found.words[:, :2])))
                    if length < shortest or not len(found.count):
                        continue
                    if named:
                        texts = [vocabulary.take(pa.array(column - 1)) for column in found.words.T]
                        names = {"lang": pa.repeat(pa.scalar(lang), len(found.count)),
                                 "phrase": texts[0] if length == 1 else pc.binary_join_element_wise(*texts, " ")}
                    else:
                        names = {"number": pa.array(keys_of(hashes, found.words).astype(np.uint32).view(np.int32))}
                    yield pa.RecordBatch.from_pydict({**names, "n": pa.array(found.count.astype(np.int64))})
    return count


def _filter(numbers: DataFrame) -> Broadcast:
    """FILTER_BITS bits, of which one is set for each number; only this table of fixed size reaches the driver."""
    parts = (numbers.select(F.pmod("number", F.lit(FILTER_BITS)).alias("bit")).groupBy(F.expr("bit div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    table[parts["at"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return numbers.sparkSession.sparkContext.broadcast(table)


def phrase_counts(tables: StoredTables, docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to five words that occur at least `least` times, and the words per lang.

    A piece of text ends at each of `.,;:!?` and at line ends; phrases lie within pieces. A missing lang is `und`.
    Most words and pairs are rare. They are first counted under short numbers; what shares its number with
    others can only seem too frequent. The exact counts then need the names of the likely phrases alone.
    """
    indexes = tables.store(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_index_rows, _INDEX), **_FEW_ROWS)

    def counted(names: list[str], columns: str, *limits) -> DataFrame:
        # Every index names a phrase once, so adding up before the shuffle would only fill memory.
        return (indexes.mapInArrow(_counter(*limits), f"{columns}, n bigint").repartition(*names)
                .groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    filters: list[Broadcast] = []
    for length in (1, 2):
        filters.append(_filter(counted(["number"], "number int", length, length, list(filters), False)))
    found = counted(["lang", "phrase"], "lang string, phrase string", 1, LONGEST, filters, True)
    return found, indexes.groupBy("lang").agg(F.sum("words").alias("total"))


def collocations(tables: StoredTables, docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """Each lang's first `most` phrases by score: lang, rank, phrase, a, l, r, n, score.

    The score compares the phrase's count a with what the counts l and r of its two parts, and the lang's n
    words, lead one to expect, times 1000; of all ways to cut it, the least surprising one counts. Phrases
    that only ever occur inside a longer one are left out. Repeated rows count again, a null text is empty.
    """
    counts, totals = phrase_counts(tables, docs, least)
    counts = tables.store(counts)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    size = F.size("words")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right")))
    named = lambda name, value: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(value))
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (cuts.join(named("left", "l"), ["lang", "left"]).join(named("right", "r"), ["lang", "right"])
              .join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("above", wide("a") * 1000 * wide("n")).withColumn("below", wide("l") * wide("r"))
              .withColumn("score", F.expr("above div below")))
    lowest = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # A phrase inside a longer one with the same count is inside one that is longer by a single word.
    inside = (phrases.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size))).alias("phrase"),
                                             F.col("n").alias("a")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return top_k_per_group(lowest.join(inside, ["lang", "phrase", "a"], "left_anti"), ["lang"], order, most, rank="rank").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language of the documents."""
    tables = StoredTables(spark, "phrases")
    return tables.finish(collocations(tables, text_table(spark, tables_dir, "documents")))
