"""Stream jobs, run over files that arrive in several chunks with a restart after each,
equal the batch rules computed in plain Python over the whole table."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercalake import schemas
from mercalake.plans import sales
from mercalake.plans.inputs import input_table
from mercalake.plans.sentiment import normalized_lexicon
from mercalake.sources.tables import Lakehouse
from mercalake.streaming import posts_stream, sales_stream
from mercalake.streaming.micro_batch import BatchTable
from tests import brute


def _workspace() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _chunks(df, time_col, folder, parts=3):
    """Write `df` in `parts` time-ordered chunks; yield after each one."""
    times = sorted({r[0] for r in df.select(time_col).distinct().collect()})
    cuts = [times[len(times) * i // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    for number, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = df
        if low is not None:
            part = part.where(F.col(time_col) >= low)
        if high is not None:
            part = part.where(F.col(time_col) < high)
        part.write.parquet(f"{folder}/chunk={number}")
        yield number


def _records(spark, tables_dir):
    rows = input_table(spark, tables_dir, "posts").select(
        "id", "created_at", "received_at", "text", "lang",
        F.col("user.name").alias("user_name"), F.col("user.screen_name").alias("screen_name")).collect()
    return [r.asDict() for r in rows]


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_a_load_may_arrive_in_pieces(spark, small_dir):
    work = _workspace()
    lake = Lakehouse(spark, f"{work}/lake")
    landed = input_table(spark, small_dir, "landed_sales")
    # Of a load that holds a sale several times, half of the rows come a micro-batch later, after a restart.
    cut = (landed.groupBy(*sales.BRONZE_KEY, "data_carga").agg(F.count_distinct("QTD_VENDA").alias("n")).where("n > 1")
           .agg(F.max("data_carga")).first()[0])
    first = (F.col("data_carga") < F.lit(cut)) | ((F.col("data_carga") == F.lit(cut)) & (F.coalesce(F.crc32("QTD_VENDA"), F.lit(0)) % 2 == 0))
    for name, rows in (("a", landed.where(first)), ("b", landed.where(~first))):
        rows.write.parquet(f"{work}/landing/chunk={name}")
        sales_stream.ingest_sales(spark, f"{work}/landing", lake, f"{work}/checkpoint")
    expected = sales.bronze_sales_rows(landed)
    streamed = lake.read("bronze", "vendas").select(*expected.columns)
    assert streamed.exceptAll(expected).isEmpty() and expected.exceptAll(streamed).isEmpty()


def test_sales_stream_equals_batch_load(spark, tables):
    work = _workspace()
    lake = Lakehouse(spark, f"{work}/lake")
    landed = input_table(spark, tables, "landed_sales")
    for _ in _chunks(landed, "data_carga", f"{work}/landing"):
        sales_stream.ingest_sales(spark, f"{work}/landing", lake, f"{work}/checkpoint")
    # A run with nothing new adds nothing.
    sales_stream.ingest_sales(spark, f"{work}/landing", lake, f"{work}/checkpoint")
    streamed = lake.read("bronze", "vendas")
    batch = sales.bronze_sales_rows(landed)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_replayed_micro_batch_adds_nothing(spark, small_dir):
    lake = Lakehouse(spark, f"{_workspace()}/lake")
    landed = input_table(spark, small_dir, "landed_sales")
    sales.merge_bronze_sales(lake, landed)
    before = lake.read("bronze", "vendas").count()
    sales.merge_bronze_sales(lake, landed)
    assert lake.read("bronze", "vendas").count() == before


def test_post_stream_keeps_first_delivery(spark, tables):
    work = _workspace()
    posts = input_table(spark, tables, "posts")
    result = None
    for _ in _chunks(posts, "received_at", f"{work}/landing"):
        result = posts_stream.dedup_posts(spark, f"{work}/landing", work)
    expected = {p["id"]: (p["text"], p["user_name"], p["received_at"])
                for p in brute.first_deliveries(_records(spark, tables))}
    got = {r["id"]: (r["mensagem"], r["usuario"], r["received_at"]) for r in result.collect()}
    assert got == expected


def _post(number, minute, text):
    time = dt.datetime(2024, 5, 1, 12, minute)
    return (number, time, ("Ana", "ana"), text, "pt", time)


def _raw_rows(spark, landed, workspace):
    """The raw post table after a run of the stream, and the ids that the run handed on."""
    handed_on = []
    raw = posts_stream.run_post_stream(spark, f"{landed}/landing", workspace,
                                       lambda new, _id: handed_on.extend(r["id"] for r in new.collect()))
    return [(r["id"], r["mensagem"]) for r in raw.read().collect()], handed_on


def test_known_posts_are_told_by_state_alone(spark):
    """Later micro-batches find copies without the posts landed before, and a replay adds nothing."""
    work = _workspace()
    first = spark.createDataFrame([_post(1, 3, "b"), _post(1, 3, "c"), _post(1, 4, "d"), _post(2, 5, None)], schemas.POSTS)
    first.write.parquet(f"{work}/landing/chunk=0")
    raw = posts_stream.run_post_stream(spark, f"{work}/landing", work)
    assert sorted((r["id"], r["mensagem"]) for r in raw.read().collect()) == [(1, "c"), (2, None)]
    # The stream goes on beside an empty raw table, from a copy of its checkpoint.
    # One copy claims an earlier arrival than the delivery that was landed; it is a copy all the same.
    second = spark.createDataFrame([_post(1, 1, "a"), _post(2, 9, "x"), _post(3, 9, "new")], schemas.POSTS)
    second.write.parquet(f"{work}/landing/chunk=1")
    alone, cut_short = f"{work}/alone", f"{work}/cut_short"
    shutil.copytree(f"{work}/checkpoints", f"{alone}/checkpoints")
    assert _raw_rows(spark, work, alone) == ([(3, "new")], [3])
    # Without its commit, Spark takes the last micro-batch for one that was cut short.
    shutil.copytree(alone, cut_short, ignore=lambda folder, names: {"1", ".1.crc"} if folder.endswith("/commits") else set())
    assert _raw_rows(spark, work, cut_short) == ([(3, "new")], [3])
    third = spark.createDataFrame([_post(3, 10, "copy")], schemas.POSTS)
    third.write.parquet(f"{work}/landing/chunk=2")
    assert _raw_rows(spark, work, cut_short) == ([(3, "new")], [])


def test_stream_scoring_scores_each_post_once(spark, small_dir):
    work = _workspace()
    posts = input_table(spark, small_dir, "posts")
    lexicon = normalized_lexicon(input_table(spark, small_dir, "sentiment_lexicon"))
    result = None
    for _ in _chunks(posts, "received_at", f"{work}/landing"):
        result = posts_stream.score_post_stream(spark, f"{work}/landing", work, lexicon)
    lexicon = brute.lexicon([tuple(r) for r in input_table(spark, small_dir, "sentiment_lexicon")
                             .select("term", "lang", "polarity").collect()])
    expected = {p["id"]: brute.score(p["text"], p["lang"], lexicon)
                for p in brute.first_deliveries(_records(spark, small_dir))}
    rows = result.collect()
    assert len(rows) == len(expected)
    assert {r["id"]: (r["label"], r["positives"], r["negatives"]) for r in rows} == expected


def test_sessions_equal_plain_python(spark, tables):
    work = _workspace()
    posts = input_table(spark, tables, "posts")
    result = None
    for _ in _chunks(posts, "received_at", f"{work}/landing"):
        result = posts_stream.posting_sessions(spark, f"{work}/landing", work)
    expected = brute.sessions(brute.first_deliveries(_records(spark, tables)))
    got = {(r["screen_name"], r["session_start"], r["session_end"], r["posts"]) for r in result.collect()}
    assert got == expected


def test_hourly_line_mentions_equal_plain_python(spark, small_dir):
    work = _workspace()
    lines = spark.createDataFrame([("PERFUMARIA",), ("CORPO E BANHO",), ("ÓLEOS",)], "str_linha string")
    posts = input_table(spark, small_dir, "posts")
    result = None
    for _ in _chunks(posts, "received_at", f"{work}/landing"):
        result = posts_stream.line_mentions_hourly(spark, f"{work}/landing", work, lines)
    counts = defaultdict(lambda: [0, 0])
    for p in brute.first_deliveries(_records(spark, small_dir)):
        if p["text"] is None:
            continue
        words = set(brute.words(p["text"]))
        start = p["created_at"].replace(minute=0, second=0, microsecond=0)
        late = p["received_at"] > start + dt.timedelta(hours=3)
        for line in ("PERFUMARIA", "CORPO E BANHO", "ÓLEOS"):
            if set(brute.words(line)) <= words:
                counts[(line, start)][1 if late else 0] += 1
    expected = {(k[0], k[1], v[0], v[1]) for k, v in counts.items() if v[0] > 0}
    got = {(r["str_linha"], r["window_start"], r["posts"], r["late_dropped"]) for r in result.collect()}
    assert got == expected


def test_sliding_windows_count_each_post_four_times(spark, small_dir):
    work = _workspace()
    brands = spark.createDataFrame([("LUMIARA",), ("AREIA CLARA",)], "str_marca string")
    posts = input_table(spark, small_dir, "posts")
    result = None
    for _ in _chunks(posts, "received_at", f"{work}/landing"):
        result = posts_stream.brand_mentions_sliding(spark, f"{work}/landing", work, brands)
    mentions, authors = defaultdict(int), defaultdict(set)
    epoch = dt.datetime(1970, 1, 1)
    for p in brute.first_deliveries(_records(spark, small_dir)):
        if p["text"] is None:
            continue
        words = set(brute.words(p["text"]))
        for brand in ("LUMIARA", "AREIA CLARA"):
            if set(brute.words(brand)) <= words:
                slot = (p["created_at"] - epoch) // dt.timedelta(hours=6)
                for back in range(4):
                    start = epoch + dt.timedelta(hours=6) * (slot - back)
                    mentions[(brand, start)] += 1
                    if p["screen_name"] is not None:
                        authors[(brand, start)].add(p["screen_name"])
    expected = {(b, s, n, len(authors[(b, s)])) for (b, s), n in mentions.items()}
    got = {(r["str_marca"], r["window_start"], r["posts"], r["authors"]) for r in result.collect()}
    assert got == expected
    # Each post is stored once, not once for every window that holds it.
    assert 4 * spark.read.parquet(f"{work}/brand_slots").agg({"posts": "sum"}).first()[0] == sum(mentions.values())


def test_sliding_totals_count_an_author_once_per_window(spark):
    table = BatchTable(spark, _workspace(), posts_stream.BRAND_SLOTS)
    slot = lambda number: dt.datetime(2024, 5, 1) + dt.timedelta(hours=6) * number
    batches = [[("A", 0, "ana", 2), ("A", 3, "ana", 1), ("A", 9, "ana", 1), ("A", 0, None, 5), ("B", 1, "ana", 1)],
               [("A", 0, "ana", 1), ("A", 2, "ana", 1), ("A", 2, "rui", 1), ("A", 1, None, 1), (None, 2, "rui", 1)]]  # late posts too
    posts, authors = defaultdict(int), defaultdict(set)
    for number, rows in enumerate(batches):
        table.write(spark.createDataFrame([(brand, slot(at), *rest) for brand, at, *rest in rows], table.schema), number)
        for brand, at, author, count in rows:
            for start in range(at - 3, at + 1):
                posts[brand, slot(start)] += count
                authors[brand, slot(start)] |= {author} - {None}
    totals = posts_stream.sliding_brand_totals(table)
    got = {(r["str_marca"], r["window_start"]): (r["posts"], r["authors"]) for r in totals.collect()}
    assert got == {key: (count, len(authors[key])) for key, count in posts.items()}
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "screen_name" in line.split("functions=")[0]]
