"""Pack documents into windows of equal length as they come, by the sum-of-squares rule.

An array counts the open windows at every fill level. A document's last part goes to the level for
which the sum of the squared counts afterwards is smallest: no fill level piles up, so for most
lengths to come there is a window that they fill exactly. Only the open windows are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from mercalake.llm.text import text_table, tokenizer_file
from mercalake.llm.tokens import word_encoder

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Open windows a task holds; beyond them the emptiest are cut up to fill the others.
MOST_OPEN = 1024

# A piece: document id, place of its first token in the document, ids (four bytes each), tokens of the document.
Piece = tuple[object, int, bytes, int]


class LevelPacker:
    """Open windows by fill level, and the rule that picks one."""

    def __init__(self, size: int = WINDOW, most_open: int = MOST_OPEN) -> None:
        self.size, self.most_open, self.open = size, most_open, 0
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """Fill level whose window takes `length` more tokens; 0 is a new window."""
        if length == self.size:
            return 0
        before, after = self.counts[1:self.size - length + 1], self.counts[length + 1:]
        # Change of the sum of squares, halved and without what all choices share.
        change = np.where(before > 0, 2 * (after - before) + 1, np.iinfo(np.int64).max)
        change[-1] -= before[-1] > 0  # a full window leaves the count
        best = int(change.argmin())
        return best + 1 if change[best] < 2 * self.counts[length] else 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece of at most one window; yields the windows that became full."""
        length = len(piece[2]) // 4
        level = self.level_for(length)
        window = self.windows[level].pop() if level else []
        window.append(piece)
        self.counts[level] -= level > 0
        self.open -= level > 0
        if level + length == self.size:
            yield window
            return
        self.windows[level + length].append(window)
        self.counts[level + length] += 1
        self.open += 1
        if self.open > self.most_open:
            yield from self.close(self.most_open // 2)

    def close(self, remaining: int) -> Iterator[list[Piece]]:
        """Fill the fullest windows with cut pieces of the emptiest until `remaining` are open."""
        ordered = [(level, window) for level, windows in enumerate(self.windows) for window in windows]
        self.windows = [[] for _ in range(self.size)]
        first = 0
        while len(ordered) - first > remaining and len(ordered) - first > 1:
            level, window = ordered.pop()
            while level < self.size and first < len(ordered):
                left, source = ordered[first]
                doc_id, start, ids, total = source.pop()
                taken = min(len(ids) // 4, self.size - level)
                kept = len(ids) // 4 - taken
                window.append((doc_id, start + kept, ids[4 * kept:], total))
                if kept:
                    source.append((doc_id, start, ids[:4 * kept], total))
                level += taken
                ordered[first] = (left - taken, source)
                first += not source
            if level < self.size:
                ordered.append((level, window))
                break
            yield window
        for level, window in ordered[first:]:
            self.windows[level].append(window)
        self.counts = np.array([*map(len, self.windows), 0])
        self.open = int(self.counts.sum())

    def finish(self) -> Iterator[list[Piece]]:
        """All windows still open: full ones, and at most one that is not."""
        yield from self.close(0)
        yield from (window for windows in self.windows for window in windows)


def _pieces(doc_id: object, ids: bytes, size: int) -> Iterator[Piece]:
    """Whole windows of a long document, then the rest."""
    for start in range(0, len(ids), 4 * size):
        yield doc_id, start // 4, ids[start:start + 4 * size], len(ids) // 4


def pack_online(docs: DataFrame, vocabulary: str, size: int = WINDOW) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Each document ends with END_OF_DOCUMENT, so a null or empty text is one token. `ids` holds
    little-endian unsigned 32-bit ids. Every task packs the rows it reads and leaves at most one
    window partly filled; a repeated run packs the same rows alike. Repeated rows are packed again.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)  # a tokenizer's file, of fixed size
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    names = schema.names

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(shared.value), LevelPacker(size)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        id_column = None

        def rows(windows: Iterator[list[Piece]]) -> pa.RecordBatch | None:
            nonlocal sequence
            found = []
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    found.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            columns = [*map(list, zip(*found))] or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_column), *map(pa.array, columns[1:])], names)

        for batch in batches:
            id_column = batch.schema.field("doc_id").type
            encoded = encoder.encode(batch["text"])
            full = (window for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                    for piece in _pieces(doc_id, ids + end, size) for window in packer.add(piece))
            if (ready := rows(full)).num_rows:
                yield ready
        if id_column is not None:
            yield rows(packer.finish())

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def read_vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's file as text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(tokenizer_file(name, folder), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    packed = pack_online(text_table(spark, tables_dir, "documents"), read_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
