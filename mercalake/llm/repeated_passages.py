"""Remove passages of 200 bytes and more that stand elsewhere too, with suffix arrays over shards.

Equal passages must meet in one shard. Each window of 200 bytes has an anchor, the 48 bytes in it with the
smallest hash, so equal windows have equal anchors. Anchors that occur once settle most of the text. Where
all that an anchor's windows cover is alike, nothing is left to compare either. Only stretches that differ
are cut out, dealt into shards by anchor, and compared there: a suffix array puts equal windows side by
side, and the prefix that neighbours share tells whether they are equal for 200 bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.llm.suffix_array import common_prefixes, suffix_array
from mercalake.llm.text import text_table, utf8
from mercalake.session import StoredTables

LENGTH = 200
_ANCHOR = 48
_CHOICES = LENGTH - _ANCHOR + 1  # places an anchor can have in a window
_STEP = 19  # windows whose anchors lie up to so many bytes apart are first compared together
#: Text that a task puts into one suffix array.
SHARD_BYTES = 4_000_000
#: Different surroundings of one anchor that are compared in one task; with more, windows are counted by hash.
MOST_SURROUNDINGS = 10_000

SPAN = "row_key bigint, first int, past int"


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or greatest) of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - width + reach], values[width - reach:])


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Hashes and places of all anchors, and the first and last start of the windows that each belongs to.

    A window belongs to its smallest hash, at each place where that occurs in it. Of places with the same
    windows only the first counts, since those windows stand there once.
    """
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.uint64), *np.zeros((3, 0), dtype=np.int64)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = np.zeros(len(data) - _ANCHOR + 1, dtype=np.uint64)
    for at in range(0, _ANCHOR, 8):
        hashes ^= eights[at:at + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    smallest = _extreme(hashes, _CHOICES, np.minimum)
    places = np.flatnonzero(_extreme(np.pad(smallest, _CHOICES - 1), _CHOICES, np.maximum) == hashes)
    found = hashes[places]
    # Windows with one smallest hash follow each other, and so do, in the same order, the places of these hashes.
    ends = np.append(np.flatnonzero(smallest[1:] != smallest[:-1]), len(smallest) - 1)
    run = np.cumsum(np.append(False, found[1:] != found[:-1]))
    first, last = np.maximum(np.append(0, ends[:-1] + 1)[run], places - _CHOICES + 1), np.minimum(ends[run], places)
    new = np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))
    return found[new], places[new], first[new], last[new]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with the stretch (from first to past) that its windows cover, and a hash of that."""
    for batch in batches:
        columns, around = [], []
        for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist()):
            data = utf8(text)
            found, places, first, last = anchors(data)
            columns.append((np.full(len(places), key, dtype=np.int64), first.astype(np.int32), (last + LENGTH).astype(np.int32),
                            (places - first).astype(np.int32), found.view(np.int64)))
            around += [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in zip(first.tolist(), (last + LENGTH).tolist())]
        yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(column)) for column in zip(*columns)),
                                          pa.array(np.array(around, dtype=np.uint64).view(np.int64))],
                                         ["row_key", "first", "past", "lead", "anchor", "around"])


def shared_parts(passages: list[tuple[int, int, int, bytes]]) -> dict[bytes, list[tuple[int, int]]]:
    """The parts of one anchor's passages that may hold equal windows, each with where it stands (text's key, place).

    A passage is given as key, place, place of the anchor in it, and bytes. Windows whose distances to the
    anchor are nearly the same share a core around it; a core that occurs once rules them out.
    """
    steps = [range((lead - len(data) + LENGTH) // _STEP, lead // _STEP + 1) for _, _, lead, data in passages]
    core = lambda lead, data, step: (step, data[lead - step * _STEP:lead - step * _STEP + LENGTH - _STEP])
    seen = Counter(core(lead, data, step) for (_, _, lead, data), own in zip(passages, steps) for step in own)
    parts: dict[bytes, list[tuple[int, int]]] = {}
    for (key, start, lead, data), own in zip(passages, steps):
        shared = [step for step in own if seen[core(lead, data, step)] > 1]
        while shared:
            low = high = shared.pop()
            while shared and shared[-1] == low - 1:
                low = shared.pop()
            first = max(0, lead - high * _STEP - _STEP + 1)
            part = data[first:min(len(data), lead - low * _STEP + LENGTH)]
            parts.setdefault(part, []).append((key, start + first))
    return parts


def repeated_starts(passages: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    """For each passage (text's key, place there, bytes): where windows start that have an equal elsewhere.

    Passages may overlap; the same place of the same text is not elsewhere.
    """
    symbols = np.frombuffer(b"\xff".join(data for _, _, data in passages) + b"\xff", np.uint8).astype(np.uint16)
    symbols[-1] = 0  # text in UTF-8 holds no byte 255, so nothing equal goes on past an end
    symbols[:-1] += 1
    sizes = np.array([len(data) + 1 for _, _, data in passages])
    ends = np.cumsum(sizes)
    at = np.arange(len(symbols))
    passage = np.repeat(np.arange(len(passages)), sizes)
    room = ends[passage] - 1 - at
    order = suffix_array(symbols)
    groups = np.flatnonzero(common_prefixes(symbols, order, room) < LENGTH)
    own = np.array([key for key, _, _ in passages], dtype=np.int64)[passage]
    inside = np.array([start for _, start, _ in passages])[passage] + at - (ends - sizes)[passage]
    many = np.zeros(len(symbols), dtype=bool)
    for spot in (own[order], inside[order]):
        many |= np.repeat(np.minimum.reduceat(spot, groups) != np.maximum.reduceat(spot, groups), np.diff(groups, append=len(order)))
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[order[many]] = True
    return [np.flatnonzero(part[:-1]) for part in np.split(repeated, ends[:-1])]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows within the passages of each anchor; the rows come sorted by anchor."""
    def ready(passages: list[tuple[int, int, bytes]], alike: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
        found = [(key, start, start + size) for key, start, size in alike]
        found += [(key, start + int(run[0]), start + int(run[-1]) + LENGTH)
                  for (key, start, _), starts in zip(passages, repeated_starts(passages) if passages else []) if len(starts)
                  for run in np.split(starts, np.flatnonzero(np.diff(starts) > LENGTH) + 1)]
        if found:
            columns = map(pa.array, zip(*found), [pa.int64(), pa.int32(), pa.int32()])
            yield pa.RecordBatch.from_arrays([*columns], ["row_key", "first", "past"])

    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("anchor", "row_key", "first", "lead", "data"))))
    passages, size, alike = [], 0, []
    for _, group in groupby(rows, key=itemgetter(0)):
        parts = shared_parts([row[1:] for row in group])
        # A part may come twice from one spot, by two places of the anchor in it.
        alike += [(*spot, len(part)) for part, spots in parts.items() if len(set(spots)) > 1 for spot in spots]
        if len(parts) > 1:  # of equal parts, one is enough for the comparison with others
            passages += [(*spots[0], part) for part, spots in parts.items()]
            size += sum(map(len, parts))
        if size >= SHARD_BYTES or len(alike) >= 100_000:
            yield from ready(passages, alike)
            passages, size, alike = [], 0, []
    yield from ready(passages, alike)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches that the given anchors' windows cover in each text."""
    for batch in batches:
        found = []
        for key, text, wanted in zip(*(batch[name].to_pylist() for name in ("row_key", "text", "wanted"))):
            data = utf8(text)
            found += [(part["anchor"], part["many"], key, part["first"], part["lead"], data[part["first"]:part["past"]]) for part in wanted]
        columns = [*map(list, zip(*found))] or [[]] * 6
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], ["anchor", "many", "row_key", "first", "lead", "data"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each passage with its hash."""
    for batch in batches:
        found = [(key, start + at, xxhash.xxh3_128_digest(data[at:at + LENGTH]))
                 for key, start, data in zip(*(batch[name].to_pylist() for name in ("row_key", "first", "data")))
                 for at in range(len(data) - LENGTH + 1)]
        columns = [*map(list, zip(*found))] or [[]] * 3
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, [pa.int64(), pa.int32(), pa.binary()])], ["row_key", "first", "window"])


def repeated_spans(tables: StoredTables, texts: DataFrame, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """(row_key, first, past): byte ranges covered by windows that start elsewhere too; they overlap and repeat.

    `texts` holds row_key and text.
    """
    found = tables.store(texts.select("row_key", "text").mapInArrow(
        _anchor_rows, "row_key bigint, first int, past int, lead int, anchor bigint, around bigint"))
    several = (found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike"))
               .where("n > 1").select("anchor", "alike"))
    # Only anchors that recur; all others are settled.
    recurring = tables.store(found.join(tables.store(several), "anchor"))
    differing = recurring.where("NOT alike")
    place = ["row_key", "first", "past", "lead"]
    kinds = tables.store(differing.groupBy("anchor", "around").agg(F.count("*").alias("n"), *(F.first(name).alias(name) for name in place)))
    whole = (recurring.where("alike").select("row_key", "first", "past")
             .unionByName(differing.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"])
                          .select("row_key", "first", "past")))
    # Of stretches that are alike, one goes to the comparison, for the sake of those that differ.
    crowds = kinds.groupBy("anchor").agg((F.count("*") > most_surroundings).alias("many"))
    wanted = (kinds.join(crowds, "anchor").groupBy("row_key")
              .agg(F.collect_list(F.struct("anchor", "many", "first", "past", "lead")).alias("wanted")))
    passages = tables.store(texts.select("row_key", "text").join(wanted, "row_key").mapInArrow(
        _cut_out, "anchor bigint, many boolean, row_key bigint, first int, lead int, data binary"))
    compared = passages.where("NOT many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, SPAN)
    # An anchor in very many different surroundings would be too much for one task: count its windows instead.
    windows = passages.where("many").select("row_key", "first", "data").mapInArrow(_windows, "row_key bigint, first int, window binary")
    spot = F.xxhash64("row_key", "first")
    equal = windows.groupBy("window").agg((F.min(spot) != F.max(spot)).alias("elsewhere")).where("elsewhere").select("window")
    counted = windows.join(equal, "window").select("row_key", "first", (F.col("first") + LENGTH).alias("past"))
    return whole.unionByName(compared).unionByName(counted)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], []]
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = utf8(text)
            kept, last, runs = [], 0, 0
            for first, past in sorted((span["first"], min(span["past"], len(data))) for span in spans or []):
                if first > last or not runs:
                    kept.append(data[last:first])
                    runs += 1
                last = max(last, past)
            kept.append(data[last:])
            for column, value in zip(columns, (len(data), len(data) - sum(map(len, kept)), runs, b"".join(kept))):
                column.append(value)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame, tables: StoredTables, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept`, the bytes left over.

    What is removed is judged on the texts as given: all copies of a passage go. Cuts may fall between the
    bytes of a character. A null text is empty; texts of repeated rows repeat each other; ids may be missing.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = (repeated_spans(tables, texts, most_surroundings).groupBy("row_key")
             .agg(F.collect_set(F.struct("first", "past")).alias("spans")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(spans, "row_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left."""
    tables = StoredTables(spark, "passages")
    cleaned = without_repeated_passages(text_table(spark, tables_dir, "documents"), tables)
    return tables.finish(cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
