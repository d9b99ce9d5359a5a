"""Near-duplicate documents by SimHash fingerprints that meet on Golay code words.

A fingerprint's 64 bits are cut into segments of 23, 23 and 18 bits. If two fingerprints differ in at
most 4 bits, then either one segment is the same in both and another differs in at most 2 bits, or all
three differ by one or two bits. Segments that differ in at most 2 bits have a near code word in
common, so the two fingerprints share a key made of a whole segment and a code word, or of three code
words. Fingerprints under one key are compared bit by bit, and only links that join separate groups are
kept, so a large group of copies gives as many links as it has members, not their square.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, permutations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercalake.llm.golay import near_words
from mercalake.llm.text import text_table, utf8
from mercalake.operators.graph import connected_components
from mercalake.session import StoredTables

#: Fingerprints of one key that a task compares at a time; larger keys are compared block by block.
BLOCK = 50_000


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of the text's word shingles; zero without words."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    # Bytes hold counts up to 255, and adding them is far faster than adding wider numbers.
    counts = sum(bits[i:i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64)
                 for i in range(0, len(bits), 255))
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big")


def simhash(text: Column, words_per_shingle: int) -> Column:
    """Fingerprint as a (signed) 64-bit integer; null and empty texts have fingerprint zero."""
    @F.pandas_udf("bigint")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(text, words_per_shingle) for text in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return of_texts(text)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, with repeats, as a row of 127 numbers."""
    segments = [(fingerprints >> np.uint64(shift) & np.uint64(mask)).astype(np.int64)
                for shift, mask in ((0, 0x7FFFFF), (23, 0x7FFFFF), (46, 0x3FFFF))]
    near = [near_words(segment).astype(np.int64) for segment in segments]
    keys = [kind << 36 | segments[same][:, None] << 12 | near[other]
            for kind, (same, other) in enumerate(permutations(range(3), 2))]
    # Between two fingerprints that differ in all segments lies a value that leaves one segment of each
    # untouched; there its code word is the nearest, in column 0.
    keys += [(6 << 36 | near[0][:, i] << 24 | near[1][:, j] << 12 | near[2][:, k])[:, None]
             for i, j, k in product(range(6), repeat=3) if 0 in (i, j, k)]
    return np.hstack(keys)


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """(point, its newly reached neighbours): links that connect what differs in at most `max_bits` bits."""
    links = []
    while len(points) > 1:
        reached, points = [points[0]], points[1:]
        while reached and len(points):
            point = reached.pop()
            near = np.bitwise_count(points ^ point) <= max_bits
            if near.any():
                links.append((point, points[near]))
                reached.extend(points[near])
                points = points[~near]
    return links


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint) rows, each key of a fingerprint once."""
    for batch in batches:
        values = batch["fingerprint"].to_numpy(zero_copy_only=False)
        keys = np.sort(golay_keys(values.view(np.uint64)), axis=1)
        first = np.ones(keys.shape, dtype=bool)
        first[:, 1:] = keys[:, 1:] != keys[:, :-1]
        yield pa.RecordBatch.from_pydict({"key": keys[first],
                                          "fingerprint": np.repeat(values, first.sum(axis=1))})


def _link(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each group of rows with equal key and blocks; the rows come sorted by them."""
        rest = None
        for batch in chain(batches, [None]):  # None: the rows have ended
            if batch is not None:
                new = np.stack([batch[name].to_numpy(zero_copy_only=False)
                                for name in ("key", "left", "right", "fingerprint")])
                rows = new if rest is None else np.hstack([rest, new])
            elif rest is None:
                return
            else:
                rows = rest
            cuts = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
            bounds = np.concatenate([[0], cuts, [rows.shape[1]] if batch is None else []]).astype(int)
            rest = rows[:, bounds[-1]:]
            sources, targets = [], []
            for group in np.flatnonzero(np.diff(bounds) > 1):
                points = rows[3, bounds[group]:bounds[group + 1]].view(np.uint64)
                for point, near in spanning_links(points, max_bits):
                    sources.append(np.full(len(near), point))
                    targets.append(near)
            if sources:
                yield pa.RecordBatch.from_pydict({"src": np.concatenate(sources).view(np.int64),
                                                  "dst": np.concatenate(targets).view(np.int64)})
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(src, dst) links that connect all fingerprints reachable by steps of at most `max_bits` (4 or fewer) bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find differences of at most 4 bits")
    # Each small row becomes a hundred, so the rows are spread out before and not by their size.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A hash of them, since rows that `distinct` dealt by the fingerprint itself would stay where they are.
    filed = (fingerprints.select("fingerprint").distinct().repartition(tasks, F.xxhash64("fingerprint"))
             .mapInArrow(_file, "key bigint, fingerprint bigint"))
    # A key's fingerprints are dealt into blocks, and every two blocks meet in one group of rows.
    blocks = (filed.groupBy("key").count().where("count > 1")
              .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Spark takes the keys for as small as the fingerprints they come from and would broadcast them.
    met = (filed.join(blocks.hint("merge"), "key")
           .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint"))
    return (met.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
            .mapInArrow(_link(max_bits), "src bigint, dst bigint").distinct())


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of `docs`: doc_id, fingerprint (64-bit integer), component_id, and the row's key and group.

    component_id is the smallest doc_id that links of at most `max_bits` differing bits reach. Rows
    without words share fingerprint zero. Repeated rows stay; a null doc_id never becomes a
    component_id unless its whole group has none.
    """
    marked = StoredTables(docs.sparkSession, "fingerprints").store(
        docs.select("doc_id", _row_key().alias("key"), simhash(F.col("text"), words_per_shingle).alias("fingerprint")))
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(smallest.select(F.col("fingerprint").alias("node")),
                                  fingerprint_links(smallest, max_bits))
    # These tables have a row per text. A few megabytes of them on disk are too much to broadcast.
    members = smallest.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint")
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = members.join(named.hint("merge"), "component").select("fingerprint", F.col("component").alias("group"), "component_id")
    return marked.join(ids.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id", "key", "group")


def _row_key() -> Column:
    """Orders rows by id, null ids last, and tells different texts under one id apart."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text"))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates, with the columns of `docs`.

    The row with the smallest doc_id stays; a group without any id keeps the row whose text has the
    smallest hash. Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    key = f"key_{uuid.uuid4().hex}"  # no column of the documents can have this name
    first = groups.groupBy("group").agg(F.min("key").alias(key)).select(key)
    kept = docs.withColumn(key, _row_key()).join(first.hint("merge"), key, "left_semi")
    # The join has already brought rows with equal keys together, in order.
    return (kept.withColumn(f"{key}_copy", F.row_number().over(Window.partitionBy(key).orderBy(key)))
            .where(F.col(f"{key}_copy") == 1).drop(key, f"{key}_copy"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in 16 hexadecimal digits and the smallest id of its group."""
    groups = near_duplicate_groups(text_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
