"""Phrase counts and scores against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from mercalake.llm import phrases
from mercalake.llm.phrases import PhraseIndex, collocations, neighbour_columns
from mercalake.session import StoredTables
from tests.llm.conftest import SCHEMA


def pieces(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [found for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered) if (found := re.findall(r"[^\x20\x09]+", piece))]


def expected(docs, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        for found in pieces(text):
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[at:at + size]) for size in range(1, 6) for at in range(len(found) - size + 1))
    usual = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 2}
    inside = {(lang, *words[at:at + size]) for (lang, *words), a in usual.items() for size in range(2, len(words))
              for at in range(len(words) - size + 1) if a >= counts[(lang, *words[at:at + size])]}
    rows = []
    for (lang, *words), a in usual.items():
        if (lang, *words) not in inside:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right, totals[lang]))
    for lang in totals:
        for rank, (_, score, a, phrase, left, right, n) in enumerate(sorted(row for row in rows if row[0] == lang)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def test_phrases_match_plain_counting(spark, words, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 3000)
    texts = [(row[1], "en" if at % 3 else None) for at, row in enumerate(odd_rows) if row[1] is None or len(row[1]) < 100_000]
    line = "Of the, Öst of the old\tKing of the old king! to be"
    texts += [(f"{line} {words[at]} {line[at:]}\r{line}", "en") for at in range(30)] + [(line, "pt")] * 3 + [("a . b ,", "xx"), ("a", "yy")]
    docs = spark.createDataFrame([(at, text, lang, *odd_rows[0][3:]) for at, (text, lang) in enumerate(texts)], SCHEMA).repartition(3)
    for least, most in ((2, 60), (25, 1000)):
        got = collocations(StoredTables(spark, "phrases-test"), docs, least, most).collect()
        assert Counter(map(tuple, got)) == Counter(expected(texts, least, most))
    assert collocations(StoredTables(spark, "phrases-test"), no_docs).count() == 0


def test_ranges_of_both_directions_agree():
    text = np.append(np.random.default_rng(5).integers(0, 5, 400), 0)
    index = PhraseIndex(*neighbour_columns(text))
    found = index.words()
    for right in (True, True, False, True):
        found, _ = index.extend(found, right)
        size = found.words.shape[1]
        windows = Counter(map(tuple, np.lib.stride_tricks.sliding_window_view(text, size).tolist()))
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == {w: n for w, n in windows.items() if 0 not in w}


def test_stored_indexes_are_read_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 120_000)
    rng = np.random.default_rng(3)
    docs = [(at, " ".join(map(str, rng.integers(0, 60_000, 120_000))), f"x{at}") for at in range(8)]
    tables = StoredTables(spark, "phrases-test")
    phrases.phrase_counts(tables, spark.createDataFrame(docs, "doc_id int, text string, lang string").coalesce(1), 100)
    files = [file.removeprefix("file:") for file in tables.written[0][0].inputFiles()]
    groups = [pq.ParquetFile(file).metadata.row_group(at) for file in files for at in range(pq.ParquetFile(file).metadata.num_row_groups)]
    assert sum(group.num_rows for group in groups) >= 8 and max(group.total_byte_size for group in groups) < 8 << 20
