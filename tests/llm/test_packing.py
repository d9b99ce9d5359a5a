"""Token ids against the tokenizer itself, and packed pieces against the texts they came from."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercalake.llm import best_fit_packing, online_packing, token_lengths
from mercalake.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def vocabulary():
    return online_packing.read_vocabulary()


@pytest.fixture(scope="module")
def expected(odd_rows, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids) for row in odd_rows]


def test_remembered_words_give_the_tokenizers_ids(odd_rows, vocabulary, expected):
    encoder = WordEncoder(vocabulary)
    for _ in range(2):  # the second time from memory
        found = encoder.encode([row[1] for row in odd_rows])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [ids for _, ids in expected]


def test_online_packing_loses_no_token(odd_docs, vocabulary, expected):
    pieces = online_packing.pack_online(odd_docs, vocabulary, size=64).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        assert piece.length * 4 == len(piece.ids)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [0, *np.cumsum([length for _, length in parts])[:-1].tolist()]
        assert sum(length for _, length in parts) <= 64
    assert sum(sum(length for _, length in parts) < 64 for parts in sequences.values()) <= 3  # one a task
    counted = Counter((piece.doc_id, piece.start + at, int(token)) for piece in pieces
                      for at, token in enumerate(np.frombuffer(piece.ids, "<u4")))
    assert counted == Counter((doc_id, at, token) for doc_id, ids in expected for at, token in enumerate([*ids, 1]))


def test_documents_go_where_the_sum_of_squares_is_smallest():
    pick = np.random.default_rng(3)
    for _ in range(300):
        packer = online_packing.LevelPacker(size=12)
        packer.counts[1:12] = pick.integers(0, 4, 11)
        length = int(pick.integers(1, 13))
        sums = {}
        for level in [0, *(level for level in range(1, 13 - length) if packer.counts[level])]:
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + length] += 1
            sums[level] = int((after[1:12] ** 2).sum())  # full windows are no longer open
        assert sums[packer.level_for(length)] == min(sums.values())


def test_open_windows_stay_few():
    packer = online_packing.LevelPacker(size=10, most_open=4)
    full = [window for at in range(200) for window in packer.add((at, 0, bytes(24), 6))]
    assert packer.open <= 4
    full += packer.finish()
    sizes = [sum(len(piece[2]) // 4 for piece in window) for window in full]
    assert sum(sizes) == 1200 and sizes.count(10) == 120


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 33, 400)
    rows = best_fit_packing.best_fit(lengths, 32)
    plain: list[list[int]] = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        free = [(32 - int(lengths[row].sum()), at) for at, row in enumerate(plain)]
        fitting = [space for space in free if space[0] >= lengths[piece]]
        plain[min(fitting)[1]].append(piece) if fitting else plain.append([piece])
    fills = lambda packed: sorted(int(lengths[row].sum()) for row in packed)
    assert fills(rows) == fills(plain)


def test_matrices_hold_every_token_once(odd_docs, vocabulary, expected):
    counted = Counter()
    for row in best_fit_packing.pack_best_fit(odd_docs, vocabulary, size=64).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 64
        for begin, end, doc_id, start in zip([0, *row.segment_ends], row.segment_ends, row.doc_ids, row.starts):
            assert positions[begin:end].tolist() == list(range(end - begin))
            counted.update((doc_id, start + at, int(token)) for at, token in enumerate(ids[begin:end]))
    assert counted == Counter((doc_id, at, token) for doc_id, ids in expected for at, token in enumerate([*ids, 1]))


def test_context_limits_are_exact(spark, odd_docs, vocabulary, expected):
    lengths = np.array([len(ids) for _, ids in expected])
    counted = odd_docs.select(token_lengths.encoded_length(spark, vocabulary, odd_docs.text).alias("length"))
    limits = token_lengths.context_limits(token_lengths.length_histogram(counted)).collect()
    assert {row.length for row in limits} == set(lengths.tolist())
    for row in limits:
        assert (row.documents, row.longer) == ((lengths == row.length).sum(), (lengths > row.length).sum())
        assert row.kept_tokens == np.minimum(lengths, row.length).sum()


def test_empty_tables(spark, no_docs, vocabulary):
    assert online_packing.pack_online(no_docs, vocabulary).count() == 0
    assert best_fit_packing.pack_best_fit(no_docs, vocabulary).count() == 0
    assert token_lengths.context_limits(spark.createDataFrame([], "length bigint, documents bigint")).count() == 0
