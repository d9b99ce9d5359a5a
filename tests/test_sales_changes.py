"""Laws of retracting loads, forecasting, rescoring and erasing, on stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from mercalake.plans.erasure import author_posts, erase_author, erase_posts
from mercalake.plans.forecast import forecast_quantities
from mercalake.plans.inputs import input_table
from mercalake.plans.pending_scores import batch_scorer, score_pending_posts
from mercalake.plans.sales import line_month_totals, merge_bronze_sales, silver_sales_from_landed
from mercalake.session import shared_dir
from mercalake.sources.tables import Lakehouse


@pytest.fixture
def lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forecast_ignores_later_sales_and_is_close(spark, mid_dir):
    totals = line_month_totals(spark, mid_dir).persist()
    rows = forecast_quantities(totals, 2020, 10)
    error, sold = rows.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum("actual")).first()
    assert error <= 0.25 * sold
    blind = forecast_quantities(totals.where("ano * 12 + mes < 2020 * 12 + 10"), 2020, 10)
    assert _same(rows.drop("actual"), blind.drop("actual"))
    assert blind.agg(F.sum("actual")).first()[0] == 0
    totals.unpersist()


def test_second_scoring_meets_only_failed_posts(spark, small_dir, lake):
    def factory():
        def score(text, language):
            if len(text) % 2:
                raise ValueError("odd length")
            return "neutral"
        return score

    first = score_pending_posts(spark, small_dir, batch_scorer(factory), lake)
    failed = first.where(F.col("error") == "ValueError: odd length")
    assert first.where(F.col("label").isNull() == F.col("error").isNull()).isEmpty()
    assert 0 < failed.count() < first.count()
    second = score_pending_posts(spark, small_dir, lake=lake)
    assert _same(second.select("id"), failed.select("id"))
    assert second.where("NOT retried").isEmpty()


def test_second_erasure_removes_nothing(spark, small_dir, lake):
    posts = input_table(spark, small_dir, "posts")
    ids = author_posts(posts, posts.first()["user"]["screen_name"])
    assert erase_posts(lake, {"posts": posts}, ids).first()["removed"] > 0
    assert erase_posts(lake, {"posts": lake.read("erased", "posts")}, ids).first()["removed"] == 0


def test_erasure_works_out_each_table_once(spark, lake):
    worked_out = spark.sparkContext.accumulator(0)

    def rows(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    kind = "id bigint, msg string"
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, None)], kind)
    ids = spark.createDataFrame([(1,), (1,), (3,)], "id bigint")
    tables = {"some": table.mapInArrow(rows, kind), "none": table.limit(0), "other": table.where("id = 2"), "all": table.where("id = 1")}
    counts = {row.table_name: (row.removed, row.kept) for row in erase_posts(lake, tables, ids).collect()}
    assert counts == {"some": (2, 3), "none": (0, 0), "other": (0, 1), "all": (2, 0)}
    assert worked_out.value == table.count()
    assert _same(lake.read("erased", "some"), table.where("id IS NULL OR id = 2"))
    no_ids = erase_posts(lake, {"some": table}, ids.limit(0)).first()
    assert (no_ids.removed, no_ids.kept) == (0, 5)


def test_no_file_holds_an_erased_authors_posts(spark, small_dir):
    before = set(_files_under(shared_dir(spark)))
    author = "ofertas_relampago_br"
    counts = {row.table_name: row.removed for row in erase_author(spark, small_dir, author).collect()}
    assert len(counts) == 7 and counts["posts"] > 0
    posts = input_table(spark, small_dir, "posts")
    ids = {row[0] for row in author_posts(posts, author).collect()}
    new = [path for path in _files_under(shared_dir(spark)) if path not in before]
    assert new
    for path in new:
        table = pq.ParquetFile(path).read()
        assert "id" in table.column_names or not {"mensagem", "msg", "text"} & set(table.column_names), path
        assert "id" not in table.column_names or not ids & set(table["id"].to_pylist()), path


def _files_under(folder):
    return glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)
