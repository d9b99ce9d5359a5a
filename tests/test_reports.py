"""Approximate reports within their error bounds, the sample, the classifier and plan shapes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercalake.plans import classifier, forecast, posts as P, sales, sentiment
from mercalake.plans.inputs import input_table
from mercalake.sources.tables import Lakehouse
from tests import brute


def test_approx_authors_within_five_percent(spark, mid_dir):
    hits = input_table(spark, mid_dir, "search_hits").collect()
    exact = defaultdict(set)
    rows = Counter()
    for h in hits:
        line = h["linha"].strip(" ")
        rows[line] += 1
        if h["usuario"] is not None:
            exact[line].add(h["usuario"])
    got = {r["linha"]: (r["rows"], r["authors"]) for r in P.approx_authors_per_line(spark, mid_dir).collect()}
    assert set(got) == set(rows)
    for line, (n, authors) in got.items():
        assert n == rows[line]
        assert abs(authors - len(exact[line])) <= 0.05 * len(exact[line])


def test_top_terms_within_tolerance(spark, mid_dir):
    records = input_table(spark, mid_dir, "posts").select(
        "id", "created_at", "received_at", "text", "lang",
        F.col("user.name").alias("user_name"), F.col("user.screen_name").alias("screen_name")).collect()
    latest = [p for p in brute.latest_copies([r.asDict() for r in records])
              if p["lang"] == "pt" and p["text"] is not None]
    counts = Counter()
    for p in latest:
        counts.update({w for w in brute.words(p["text"]) if len(w) >= 3})
    n = len(latest)
    got = {r["token"]: r["posts"] for r in P.approx_top_terms(spark, mid_dir).collect()}
    assert len(got) == 50
    for token, estimate in got.items():
        assert abs(estimate - counts[token]) <= 0.001 * n
    fiftieth = sorted(counts.values(), reverse=True)[49]
    assert all(t in got for t, c in counts.items() if c > fiftieth + 0.002 * n)


def test_sample_is_bounded_repeatable_and_from_the_key(spark, small_dir):
    silver = P.silver_posts_from_hits(input_table(spark, small_dir, "search_hits"))
    first = P.seeded_sample(silver, k=3, seed=11).collect()
    again = P.seeded_sample(silver, k=3, seed=11).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ids = defaultdict(set)
    smallest = {}
    for r in silver.where(F.col("chave").isNotNull() & F.col("msg").isNotNull()).collect():
        ids[r["chave"]].add(r["id"])
        key = (r["chave"], r["id"])
        smallest[key] = min(smallest.get(key, r["msg"]), r["msg"])
    per_key = Counter(r["chave"] for r in first)
    assert per_key == Counter({k: min(3, len(v)) for k, v in ids.items()})
    assert all(smallest[(r["chave"], r["id"])] == r["msg"] for r in first)


def test_classifier_beats_majority_on_held_out_posts(spark, mid_dir):
    import tempfile

    model_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    held_out = classifier.train_sentiment_classifier(spark, mid_dir, model_path).collect()
    accuracy = sum(r["label"] == r["predicted"] for r in held_out) / len(held_out)
    labels = classifier.resolved_labels(input_table(spark, mid_dir, "sentiment_labels"))
    training = labels.where(F.pmod("id", F.lit(5)) != 0).groupBy("label").count().orderBy(F.desc("count")).first()
    majority = sum(r["label"] == training["label"] for r in held_out) / len(held_out)
    assert accuracy >= 0.6 and accuracy > majority
    assert all(r["id"] % 5 == 0 for r in held_out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_aggregate_by_hash(spark, small_dir):
    silver = sales.silver_sales_from_landed(input_table(spark, small_dir, "landed_sales"))
    plan = _plan(silver)
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_search_limits_groups_before_the_shuffle(spark, small_dir):
    found = P.search_posts_by_key(spark, small_dir)
    found.collect()
    plan = _plan(found)
    assert "WindowGroupLimit" in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    months = sales.best_lines(sales.line_month_totals(spark, small_dir), 2019, 12)
    months.collect()
    scans = [line for line in _plan(months).splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("QTD_VENDA" in s or "ReadSchema" in s for s in scans)
    scan_text = " ".join(scans)
    assert "received_at" not in scan_text


def test_line_sales_beside_mentions_keeps_both_sides(spark, small_dir):
    from mercalake.plans import sentiment as S

    result = S.line_sales_and_mentions(spark, small_dir)
    silver = sales.silver_sales_from_landed(input_table(spark, small_dir, "landed_sales"))
    line_month = sales.sum_quantity(silver, ["str_linha", "ano", "mes"]).where(
        F.col("str_linha").isNotNull() & F.col("ano").isNotNull() & F.col("mes").isNotNull())
    sold = result.where(F.col("qtd").isNotNull() | F.col("str_linha").isNotNull())
    assert result.select("str_linha", "ano", "mes").distinct().count() == result.count()
    assert line_month.join(result, ["str_linha", "ano", "mes"], "left_anti").isEmpty()
    gold = S.gold_posts_rows(spark, small_dir)
    dimension = sales.brand_line_dimension_rows(silver)
    mentioned = (gold.join(dimension.where(F.col("chave").isNotNull()).select("chave", "str_linha").distinct(), "chave")
                 .count())
    assert result.agg(F.sum("posts")).first()[0] == mentioned
    assert sold.count() == result.count()


def test_period_filter_reaches_the_stored_gold_scan(spark, small_dir):
    import tempfile

    from mercalake.sources.tables import Lakehouse

    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sales.sales_by_line_month(spark, small_dir, lake=lake)
    month = sales.best_lines(lake.read("gold", "tabela4_linha_ano_mes"), 2019, 12)
    month.collect()
    scan = next(line for line in _plan(month).splitlines() if "FileScan parquet" in line)
    assert "PushedFilters:" in scan and "EqualTo(ano,2019)" in scan and "EqualTo(mes,12)" in scan
    assert "ReadSchema: struct<str_linha:string,ano:int,mes:int,qtd:bigint>" in scan


@pytest.mark.parametrize("report", [forecast.forecast_line_sales, sentiment.brand_sentiment_vs_sales,
                                    sentiment.line_sales_and_mentions])
def test_reports_deduplicate_sales_once(spark, small_dir, report, capsys):
    report(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "QTD_VENDA" not in plan  # landed sales are not read again
