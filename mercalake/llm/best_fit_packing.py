"""Pack documents into rows of equal length by best-fit decreasing, and write them as id matrices.

Pieces are placed from the longest to the shortest, each into the row whose free space it leaves
smallest. A segment tree over the free spaces finds that row in a number of steps that is the
logarithm of the row length. Longer documents are split into whole rows and a rest; no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, types as T

from mercalake.llm.online_packing import END_OF_DOCUMENT, WINDOW, read_vocabulary
from mercalake.llm.text import text_table
from mercalake.llm.tokens import word_encoder

#: Tokens a task packs together: enough pieces of every length to leave little padding.
BATCH_TOKENS = 8_000_000


class FreeSpaceTree:
    """Which amounts of free space occur, as a segment tree over 0 to `size`."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def smallest(self, least: int) -> int | None:
        """The smallest free space of at least `least`, or None."""
        counts, node = self.counts, least + self.leaves
        while not counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not counts[node]
        return node - self.leaves


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Rows of piece numbers; `lengths` are from 1 to `size`. Equal lengths keep their order."""
    tree, rows, by_space = FreeSpaceTree(size), [], [[] for _ in range(size + 1)]
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        space = tree.smallest(length)
        if space is None:
            space, row = size, len(rows)
            rows.append([])
        else:
            row = by_space[space].pop()
            tree.change(space, -1)
        rows[row].append(piece)
        if space > length:
            by_space[space - length].append(row)
            tree.change(space - length, 1)
    return rows


def pack_best_fit(docs: DataFrame, vocabulary: str, size: int = WINDOW, padding: int = 0) -> DataFrame:
    """One row per packed sequence, ready to be written and read as matrices.

    `ids` and `positions` are rows of `size` little-endian unsigned 16-bit numbers; positions start
    again from 0 with every piece and with the padding. `segment_ends` are the cumulative lengths of
    the pieces, which come from `doc_ids` at the tokens `starts`. A null or empty text is the one
    token that ends a document; repeated rows are packed again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a tokenizer's file, of fixed size
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("positions", T.BinaryType()),
                           T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
                           T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
                           T.StructField("starts", T.ArrayType(T.LongType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        if encoder.whole.get_vocab_size() > 2**16 or size > 2**16:
            raise ValueError("ids and positions must fit 16 bits")
        sequence = TaskContext.get().partitionId() << 33
        count_up, id_type = np.arange(size, dtype="<u2"), None

        def matrices(pieces: list[tuple[object, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = best_fit(np.array([len(ids) for _, _, ids in pieces], dtype=np.int64), size)
            for first in range(0, len(rows), 500):
                columns = [[] for _ in schema.names]
                for row in rows[first:first + 500]:
                    ends = np.cumsum([len(pieces[piece][2]) for piece in row])
                    spare = size - int(ends[-1])
                    columns[0].append(sequence)
                    columns[1].append(np.concatenate([*(pieces[piece][2] for piece in row),
                                                      np.full(spare, padding, dtype="<u2")]).tobytes())
                    columns[2].append(b"".join(count_up[:length].tobytes()
                                               for length in [*np.diff(ends, prepend=0), spare]))
                    columns[3].append(ends.tolist())
                    columns[4].append([pieces[piece][0] for piece in row])
                    columns[5].append([pieces[piece][1] for piece in row])
                    sequence += 1
                types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type),
                         pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], schema.names)

        waiting, tokens = [], 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, data in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(np.frombuffer(data, dtype="<u4"), END_OF_DOCUMENT).astype("<u2")
                waiting += [(doc_id, start, ids[start:start + size]) for start in range(0, len(ids), size)]
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield from matrices(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield from matrices(waiting)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids, with segment lengths and positions."""
    return pack_best_fit(text_table(spark, tables_dir, "documents"), read_vocabulary())
