"""Searches and filters against plain Python, classifiers on held-out rows, archives by a round trip."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from mercalake.llm import (compression_quality, credentials, decontamination, line_frequency, simhash, toxicity,
                           web_archive)
from tests.llm.conftest import SCHEMA, rows

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def test_benchmark_search_matches_every_window(spark, odd_rows, odd_docs, monkeypatch):
    texts = [row[1] for row in odd_rows]
    items = [("a", texts[0][20:200]), ("b", texts[1][:90].upper()), ("b", texts[1][:90]), ("c", "só TRÊS"), ("d", None),
             (None, texts[2][-80:]), ("e", "...")]
    windows = {}
    for item, text in items:
        found = ITEM_WORD.findall(lower(text))
        size = min(10, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[at:at + size]), set()).add(item or "")
    expected = Counter()
    for text in texts:
        found, hit, names = ITEM_WORD.findall(lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(found) - size + 1):
                if (item := windows.get(tuple(found[at:at + size]))) is not None:
                    hit |= set(range(at, at + size))
                    names |= item
        expected[len(found), len(hit), tuple(sorted(names))] += 1
    for size in (2_000_000, 100):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        overlap = decontamination.benchmark_overlap(spark, spark.createDataFrame(items, "item_id string, text string"), F.col("text"))
        got = odd_docs.select(overlap.alias("o")).select("o.*").collect()
        assert Counter((row.n_words, row.n_hit, tuple(row["items"])) for row in got) == expected


def test_near_duplicate_groups_match_all_pairs(odd_rows, odd_docs, no_docs):
    def fingerprint(text):
        found = WORD.findall(lower(text))
        shingles = [" ".join(found[at:at + 4]) for at in range(max(1, len(found) - 3))] if found else []
        hashes = Counter(xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
        return sum(1 << bit for bit in range(64)
                   if 2 * sum(n for value, n in hashes.items() if value >> bit & 1) > len(shingles))

    prints = [fingerprint(row[1]) for row in odd_rows]
    group = list(range(len(prints)))
    for a, one in enumerate(prints):
        for b, other in enumerate(prints[:a]):
            if (one ^ other).bit_count() <= 4:
                group = [group[b] if value == group[a] else value for value in group]
    smallest = {name: min((row[0] for row, own in zip(odd_rows, group) if own == name and row[0] is not None), default=None)
                for name in group}
    expected = Counter((row[0], value, smallest[name]) for row, value, name in zip(odd_rows, prints, group))
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in got) == expected
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_tables_with_a_row_per_text_are_not_broadcast(odd_docs, capsys):
    links = simhash.fingerprint_links(odd_docs.select(F.xxhash64("text").alias("fingerprint")))
    for table in (links, simhash.near_duplicate_groups(odd_docs), simhash.without_near_duplicates(odd_docs)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_golay_keys_meet_within_four_bits():
    pick = np.random.default_rng(2)
    values = pick.integers(0, 2**63, 2000, dtype=np.uint64)
    others = values.copy()
    for _ in range(4):
        others ^= np.uint64(1) << pick.integers(0, 64, len(values), dtype=np.uint64)
    assert all(set(a) & set(b) for a, b in zip(simhash.golay_keys(values).tolist(), simhash.golay_keys(others).tolist()))


def test_line_filter_counts_and_verdicts(spark, odd_rows, no_docs):
    own = [" ".join(f"{'abcde'[doc]}w{word}" for word in range(60)) for doc in range(5)]
    texts = [f"Menu 12 | home\n{text}\nsame\nsame" for text in own] + ["Menu 7 | home\n" * 40] + [row[1] for row in odd_rows]
    docs = spark.createDataFrame(rows(*texts), SCHEMA).withColumnRenamed("source", "host")
    got = {row.doc_id: row for row in line_frequency.filter_lines(docs, most_documents=3).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        found = WORD.findall(text or "")
        windows = list(zip(found, found[1:], found[2:]))
        twice = {word for at, window in enumerate(windows) if Counter(windows)[window] > 1 for word in (at, at + 1, at + 2)} \
            if len(windows) < 1000 else set(range(len(found)))  # the one very long text is a single repeated word
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(twice))
    assert got[0].kept and got[0].clean_text == own[0] and not got[5].kept
    assert line_frequency.filter_lines(no_docs.withColumnRenamed("source", "host")).count() == 0


def test_frequent_lines_depend_on_the_size_of_the_host(spark):
    own = lambda doc: " ".join(f"w{'abcdefghij'[doc % 10]}{'abcdefghij'[doc // 10 % 10]}{doc // 100 * 'x'}y{'z' * word}"
                               for word in range(60))
    menu = " ".join("m" * size for size in range(1, 151)) + "\n"
    small = [(doc, "small", menu + own(doc)) for doc in range(20)]
    large = [(100 + doc, "large", (menu if doc < 6 else "") + own(doc)) for doc in range(700)]
    docs = spark.createDataFrame(small + large, "doc_id bigint, host string, text string")
    got = {row.doc_id: row for row in line_frequency.filter_lines(docs).collect()}
    # All pages of the small host share the menu and hold little else; under 1 % of the large one do.
    assert all(got[doc].clean_text == own(doc) and not got[doc].base_failed and not got[doc].kept
               for doc in range(20))
    assert all(got[doc_id].clean_text == text for doc_id, _, text in large)


def test_classifiers_on_held_out_rows(spark, words, odd_docs, no_docs):
    pick = np.random.default_rng(6)
    texts, marks = [], []
    for at in range(600):
        good, toxic = at % 2, at % 3 == 0
        text = pick.choice(words, 80).tolist()
        text = text if good else [word.upper() + "!!" for word in text]
        texts.append(" ".join([*text, "vileword"] if toxic else text))
        marks.append((at, int(good), int(toxic)))
    docs = spark.createDataFrame(rows(*texts), SCHEMA)
    labels = spark.createDataFrame([*marks, (None, 1, 1), (7000, None, None)], "doc_id bigint, quality int, toxic int")
    quality, toxic = compression_quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", compression_quality.held_out().alias("held_out"),
                         compression_quality.quality_score(spark, quality, F.col("text")).alias("quality"),
                         toxicity.toxicity_score(spark, toxic, F.col("text")).alias("toxic")).where("held_out").collect()
    assert len(scored) > 100
    assert np.mean([(row.quality >= 0.5) == marks[row.doc_id][1] for row in scored]) > 0.95
    assert np.mean([(row.toxic >= 0.7) == marks[row.doc_id][2] for row in scored]) > 0.95
    odd = odd_docs.select(compression_quality.quality_score(spark, quality, F.col("text")).alias("q"),
                          toxicity.toxicity_score(spark, toxic, F.col("text")).alias("t")).collect()
    assert all(0 <= value <= 1 for row in odd for value in row)
    assert compression_quality.fit_quality(no_docs, labels).scores(["x", None]).tolist() == [0.5, 0.5]


def test_secrets_by_pattern_and_by_format():
    digits = lambda at, size: hashlib.sha256(str(at).encode()).hexdigest()[:size]  # made-up credentials
    learnt = [("assign", digits(at, 40)) for at in range(200)]
    learnt += [("ordinary", word * 3) for word in ("thering", "station", "plenty-of", "mill1ons", "another") for _ in range(5)]
    formats = credentials.learn_formats(learnt)
    text = f"é Token = '{digits(1, 40)}' AKIA{'Q7' * 8} token: short {digits(2, 20).upper()} theringtheringthering"
    spans = formats.spans(text)
    assert [span[0] for span in spans][:3] == ["assign", "hex", "access"]
    assert credentials.without_secrets(text, spans).startswith("é [removed]' [removed] token: short")
    assert text[slice(*spans[1][1:])] == digits(1, 40) and "thering" in credentials.without_secrets(text, spans)
    assert formats.spans(None) == [] and credentials.learn_formats([]).spans("x" * 30 + "1") == []


def made_up_key(at, size, symbols=string.ascii_letters + string.digits):
    """A random key made up for the tests."""
    return "".join(random.Random(at).choices(symbols, k=size))


def test_bare_credentials_of_a_learnt_format_are_found(spark, words):
    pick = random.Random(7)
    bare = [f"ghp_{made_up_key(at, 36)}" for at in range(100, 140)]
    keys = [f"token=ghp_{made_up_key(at, 36)}" for at in range(100)] + [f"Bearer {key}" for key in bare]
    docs = spark.createDataFrame(rows(*(" ".join([*pick.choices(words, k=80), key]) for key in keys)), SCHEMA)
    formats = credentials.learn_formats(credentials.labelled_strings(docs))
    clean = [join.join(pick.choices(words, k=4)) for join in ("", "", "-") for _ in range(100)]
    assert [key for key in bare if formats.spans(f"Bearer {key}") != [("format", 7, 47)]] == []
    assert [text for text in clean if formats.spans(text)] == []


def test_formats_are_learnt_from_the_credentials_of_all_documents(spark):
    keys = [made_up_key(at, 20) for at in range(2500)]
    docs = spark.createDataFrame(rows(*(f"token={key}" for key in keys), None, ""), SCHEMA)
    got = credentials.learn_formats(credentials.labelled_strings(docs)).kinds
    expected = credentials.learn_formats([("assign", key) for key in keys]).kinds
    assert [(kind.taken, kind.ends) for kind in got] == [(kind.taken, kind.ends) for kind in expected]
    no_docs = credentials.labelled_strings(docs.limit(0))
    assert credentials.learn_formats(no_docs).spans("x" * 30 + "1") == []


def test_short_credentials_and_those_without_digits_are_found(words):
    learnt = [("assign", made_up_key(at, 16)) for at in range(400)] + [("ordinary", word) for word in words]
    formats = credentials.learn_formats(learnt)
    short = [made_up_key(at, 12) for at in range(400, 600)]
    letters = [made_up_key(at, 16, string.ascii_letters) for at in range(600, 800)]
    for keys in short, letters:
        assert sum(formats.spans(f"Bearer {key}") == [("format", 7, 7 + len(key))] for key in keys) > len(keys) / 2
    assert [pair for pair in zip(words, words[1:]) if formats.spans("".join(pair))] == []


def test_a_key_goes_whole_when_a_pattern_finds_a_part_of_it():
    digits = lambda at, size: hashlib.sha256(str(at).encode()).hexdigest()[:size]
    learnt = [("assign", f"key-{digits(at, 20)}{made_up_key(at, 16)}") for at in range(300)]
    learnt += [("ordinary", word) for word in ("thering", "station", "plenty", "another") for _ in range(5)]
    formats = credentials.learn_formats(learnt)
    key = f"key-{digits(900, 20)}Zq{made_up_key(900, 14)}"
    spans = formats.spans(f"Bearer {key} and more")
    assert ("format", 7, 7 + len(key)) in spans and any(kind == "hex" for kind, *_ in spans)
    assert credentials.without_secrets(f"Bearer {key} and more", spans) == "Bearer [removed] and more"


def test_archives_read_back_in_order(spark, tmp_path):
    cut = "line\r\n\r\nWARC/1.1\r\n\r\n" * 9
    pages = [(1, "http://b.example/ x", cut), (2, None, cut), (3, "a", None), (4, "", "\r\n"), (None, "u", "\r\n\r\n"),
             (6, "u", "é" * 60), (5, "u", "é" * 60), (7, "http://a.example", "short"), (8, "http://a.example", "short")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    web_archive.write_archives(frame, f"{tmp_path}/archives")
    got = web_archive.capture_histories(spark, f"{tmp_path}/archives").collect()
    refers = {2: 1, 6: 5}
    assert {(row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in got} == {
        (page, len(data := (html or "").encode()), hashlib.sha256(data).hexdigest(),
         "revisit" if page in refers else "response", refers.get(page)) for page, _, html in pages}
    assert [row.url_key for row in got] == sorted(row.url_key for row in got)


def test_merging_runs_is_sorting():
    pick = np.random.default_rng(8)
    runs = [sorted((str(pick.integers(20)), "t", int(pick.integers(9))) for _ in range(pick.integers(15))) for _ in range(6)]
    assert list(web_archive.merge_runs(runs)) == sorted(row for run in runs for row in run)
    assert list(web_archive.merge_runs([])) == []
