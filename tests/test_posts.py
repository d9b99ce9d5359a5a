"""Post rules checked against plain-Python versions on the small tables and the odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercalake import schemas
from mercalake.plans import posts as P
from mercalake.plans import sentiment as S
from mercalake.plans.inputs import input_table
from tests import brute

LEXICON = "lang string, term string, flags int"


def _records(spark, tables_dir):
    rows = input_table(spark, tables_dir, "posts").select(
        "id", "created_at", "received_at", "text", "lang",
        F.col("user.name").alias("user_name"), F.col("user.screen_name").alias("screen_name")).collect()
    return [r.asDict() for r in rows]


def _lexicon_rows(spark, tables_dir):
    return [tuple(r) for r in input_table(spark, tables_dir, "sentiment_lexicon")
            .select("term", "lang", "polarity").collect()]


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_lexicon_scores_match_plain_python(spark, tables):
    entries = brute.lexicon(_lexicon_rows(spark, tables))
    expected = {p["id"]: brute.score(p["text"], p["lang"], entries)
                for p in brute.latest_copies(_records(spark, tables))}
    got = {r["id"]: (r["label"], r["positives"], r["negatives"])
           for r in S.score_posts_lexicon(spark, tables).collect()}
    assert got == expected


def test_keyword_search_matches_plain_python(spark, tables):
    keys = [tuple(r) for r in input_table(spark, tables, "landed_sales")
            .where(F.col("MARCA").isNotNull() & F.col("LINHA").isNotNull())
            .select("MARCA", "LINHA").distinct().collect()]
    expected = brute.search(_records(spark, tables), keys)
    got = {(r["marca"], r["linha"], r["id"]) for r in P.search_posts_by_key(spark, tables).collect()}
    assert got == expected


def test_author_groups_match_union_find(spark, tables):
    records = _records(spark, tables)
    hits = input_table(spark, tables, "search_hits").select("id", "usuario").collect()
    pairs = set()
    for r in records:
        if r["user_name"] is not None:
            pairs.add((r["user_name"], f"p:{r['id']}"))
            if r["screen_name"] is not None:
                pairs.add((r["user_name"], f"h:{r['screen_name']}"))
    for h in hits:
        if h["usuario"] is not None:
            pairs.add((h["usuario"], f"p:{h['id']}"))
    expected = brute.components(pairs)
    got = {r["usuario"]: (r["group_name"], r["group_size"]) for r in P.user_rename_groups(spark, tables).collect()}
    assert got == expected


def test_late_posts_use_first_delivery(spark, tables):
    firsts = brute.first_deliveries(_records(spark, tables))
    expected = {p["id"]: int((p["received_at"] - p["created_at"]).total_seconds() // 60)
                for p in firsts if p["received_at"] - p["created_at"] > dt.timedelta(hours=2)}
    got = {r["id"]: r["delay_minutes"] for r in P.late_posts_report(spark, tables).collect()}
    assert got == expected


def _post(spark, rows):
    # Made-up posts for the test: (id, created_at, name, text, lang).
    data = [(i, t, (n, f"h{n}"), text, lang, t) for i, t, n, text, lang in rows]
    return spark.createDataFrame(data, schemas.POSTS)


def test_search_caps_at_newest_and_matches_whole_words(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=i), "ana", "Brand#1 PROMO adorei", "pt") for i in range(51)]
    rows.append((100, base + dt.timedelta(days=1), "bia", "Brand#17 PROMO", "pt"))
    rows.append((101, base + dt.timedelta(days=2), "bia", "Brand#1 PROMO", "en"))
    keys = spark.createDataFrame([("Brand#1", "PROMO")], "marca string, linha string")
    found = P.search_posts(_post(spark, rows), keys).collect()
    assert sorted(r["id"] for r in found) == list(range(1, 51))


def test_lexicon_negation_and_form(spark):
    lexicon = [("pt", "adorei", 1), ("pt", "bom", 1), ("pt", "gostei", 1), ("pt", "péssimo", 2),
               ("pt", "caro", 2), ("pt", "não", 4)]
    lexicon = spark.createDataFrame(lexicon, LEXICON)
    texts = ["adorei", "péssimo", "bom mas caro", "não gostei", "chegou hoje", "PÉSSIMO", None,
             "não péssimo"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, msg string")
    got = [(r["label"], r["positives"], r["negatives"])
           for r in S.score_text(df, "msg", "pt", lexicon).orderBy("id").collect()]
    assert got == [("positive", 1, 0), ("negative", 0, 1), ("mixed", 1, 1), ("negative", 0, 1),
                   ("neutral", 0, 0), ("negative", 0, 1), (None, None, None), ("positive", 1, 0)]


def test_silver_posts_key_and_message(spark):
    hits = spark.createDataFrame(
        [(1, "ana", "a\r\nb", dt.datetime(2022, 6, 2, 1), " BETA ", "CABELOS", "f", dt.datetime(2022, 6, 3)),
         (1, "ana", "a\r\nb", dt.datetime(2022, 6, 2, 1), " BETA ", "CABELOS", "f", dt.datetime(2022, 6, 4))],
        schemas.SEARCH_HITS)
    rows = P.silver_posts_from_hits(hits).collect()
    assert len(rows) == 1
    assert rows[0]["chave"] == "BETA - CABELOS" and rows[0]["msg"] == "a  b"
    assert rows[0]["dt_tweet"] == dt.date(2022, 6, 2) and rows[0]["data_carga"] == dt.datetime(2022, 6, 4)


def test_gold_posts_second_run_scores_nothing(spark, small_dir):
    import tempfile

    from mercalake.sources.tables import Lakehouse

    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = S.gold_posts_lexicon(spark, small_dir, lake=lake).count()
    silver = P.silver_posts_from_hits(input_table(spark, small_dir, "search_hits"))
    assert first == silver.count()
    added = S.merge_gold_posts(lake, silver, S.lexicon_labeller(spark.createDataFrame([], LEXICON)))
    assert added.count() == 0
    assert lake.read("gold", "tweets").count() == first


def test_equal_texts_are_counted_once_and_by_language(spark):
    lexicon = spark.createDataFrame([("pt", "bom", 1), ("es", "bom", 2), ("pt", "jamais", 6)], LEXICON)
    # Made-up posts for the test; the first two are equal, and "jamais" is negative and a negator.
    rows = [(1, "pt", "bom bom"), (2, "pt", "bom bom"), (3, "es", "bom bom"), (4, None, "bom"), (5, "pt", "jamais bom"),
            (6, "pt", "jamais jamais"), (7, "pt", "")]
    scored = S.score_text(spark.createDataFrame(rows, "id int, lang string, text string"), "text", F.col("lang"), lexicon)
    got = {r["id"]: (r["positives"], r["negatives"]) for r in scored.collect()}
    assert got == {1: (2, 0), 2: (2, 0), 3: (0, 2), 4: (0, 0), 5: (0, 2), 6: (1, 1), 7: (0, 0)}


def test_names_are_tied_by_shared_handles_and_ids_only(spark):
    t = dt.datetime(2022, 1, 1)
    # Made-up posts for the test: (id, created_at, (name, handle), text, lang, received_at).
    posts = spark.createDataFrame([(1, t, ("b", "h1"), "", "pt", t), (2, t, ("a", "h1"), "", "pt", t), (3, t, ("a", "h1"), "", "pt", t),
                                   (4, t, ("c", "4"), "", "pt", t), (5, t, ("d", None), "", "pt", t), (6, t, (None, "h1"), "", "pt", t)],
                                  schemas.POSTS)
    hits = spark.createDataFrame([(2, "e"), (4, "c"), (9, "f"), (None, "f"), (None, "d")], "id long, usuario string")
    assert P.shared_links(posts, hits).count() == 2  # b with a, e with a
    got = {r["usuario"]: (r["group_name"], r["group_size"]) for r in P.author_groups(posts, hits).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "e": ("a", 3), "c": ("c", 1), "d": ("d", 1), "f": ("f", 1)}


def test_key_without_words_matches_every_post(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=i), "ana", "PROMO adorei" if i % 2 else "???", "pt") for i in range(6)]
    keys = spark.createDataFrame([("*", "-"), ("+", "."), ("", "promo")], "marca string, linha string")
    found = {}
    for r in P.search_posts(_post(spark, rows), keys, k=4).collect():
        found.setdefault(r["marca"], set()).add(r["id"])
    assert found == {"*": {2, 3, 4, 5}, "+": {2, 3, 4, 5}, "": {1, 3, 5}}
