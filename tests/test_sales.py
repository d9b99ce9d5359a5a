"""Sales merges, deduplication and summaries on hand-written batches and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from mercalake import schemas
from mercalake.plans import sales
from mercalake.plans.inputs import input_table
from mercalake.sources.tables import Lakehouse

A = "Base_2019.xlsx.txt"
B = "Base_2019_v2.xlsx.txt"
LOAD_A = dt.datetime(2022, 6, 1)
LOAD_B = dt.datetime(2022, 6, 2)

# File A, then a corrected file B loaded a day later.
FILE_A = [
    ("1", "ALFA", "1", "PERFUMARIA", "2019-12-01", "10", A, LOAD_A),
    ("1", "ALFA", "1", "PERFUMARIA", "2019-12-01", "4", A, LOAD_A),
    ("1", "ALFA", "2", "CABELOS", "2019-12-02", "7", A, LOAD_A),
    ("2", " BETA ", "2", "CABELOS", "2019-12-03 00:00:00", "5.0", A, LOAD_A),
    ("2", "BETA", "3", "SOLAR", "2019-11-30", "abc", A, LOAD_A),
    ("2", "BETA", "3", "SOLAR", "31/12/2019", "9", A, LOAD_A),
    ("3", None, "1", "PERFUMARIA", "2019-12-04", "1", A, LOAD_A),
]
FILE_B = [
    ("1", "ALFA", "1", "PERFUMARIA", "2019-12-01", "11", B, LOAD_B),
    ("1", "ALFA", "3", "SOLAR", "2020-01-01", "3", B, LOAD_B),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_SALES)


def _lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _month_totals(silver):
    return {(r["ano"], r["mes"]): r["qtd"] for r in sales.sum_quantity(silver, ["ano", "mes"]).collect()}


def test_silver_after_each_file(spark):
    after_a = sales.silver_sales(_frame(spark, FILE_A))
    assert after_a.count() == 6
    totals = _month_totals(after_a)
    assert totals[(2019, 11)] is None
    assert totals[(2019, 12)] == 23
    assert totals[(None, None)] == 9
    assert (2020, 1) not in totals

    after_b = sales.silver_sales(_frame(spark, FILE_A + FILE_B))
    assert after_b.count() == 7
    totals = _month_totals(after_b)
    assert totals[(2019, 12)] == 24
    assert totals[(2020, 1)] == 3


def test_best_line_and_tie_by_name(spark):
    line_month = sales.sum_quantity(sales.silver_sales(_frame(spark, FILE_A)), ["str_linha", "ano", "mes"])
    best = sales.best_lines(line_month, 2019, 12).collect()
    assert [(r["str_linha"], r["qtd"]) for r in best] == [("CABELOS", 12)]
    line_month = sales.sum_quantity(sales.silver_sales(_frame(spark, FILE_A + FILE_B)),
                                    ["str_linha", "ano", "mes"])
    best = sales.best_lines(line_month, 2019, 12).collect()
    assert [(r["str_linha"], r["qtd"]) for r in best] == [("CABELOS", 12)]


def test_padded_brand_trimmed_key(spark):
    silver = sales.silver_sales(_frame(spark, FILE_A))
    keys = {r["chave"] for r in silver.select("chave").collect()}
    assert "BETA - CABELOS" in keys and None in keys


def test_bronze_rerun_adds_nothing_and_batches_commute(spark):
    lake = _lake(spark)
    sales.merge_bronze_sales(lake, _frame(spark, FILE_A))
    sales.merge_bronze_sales(lake, _frame(spark, FILE_B))
    first = sorted(lake.read("bronze", "vendas").collect())
    # File A loaded again later, with an edited quantity: nothing is added.
    edited = [r[:5] + ("99", A, dt.datetime(2022, 6, 3)) for r in FILE_A]
    sales.merge_bronze_sales(lake, _frame(spark, edited))
    sales.merge_bronze_sales(lake, _frame(spark, FILE_B))
    assert sorted(lake.read("bronze", "vendas").collect()) == first
    all_at_once = sorted(sales.bronze_sales_rows(_frame(spark, FILE_A + FILE_B + edited)).collect())
    assert all_at_once == first


def test_batch_by_batch_equals_one_run(spark, small_dir):
    landed = input_table(spark, small_dir, "landed_sales")
    loads = sorted(r[0] for r in landed.select("data_carga").distinct().collect())
    lake = _lake(spark)
    middle = loads[len(loads) // 2]
    sales.merge_bronze_sales(lake, landed.where(F.col("data_carga") < middle))
    sales.merge_bronze_sales(lake, landed.where(F.col("data_carga") >= middle))
    sales.merge_bronze_sales(lake, landed.where(F.col("data_carga") >= middle))
    stepwise = lake.read("bronze", "vendas")
    at_once = sales.bronze_sales_rows(landed)
    assert stepwise.exceptAll(at_once).isEmpty() and at_once.exceptAll(stepwise).isEmpty()


def test_only_files_loaded_again_are_compared(spark):
    # Made-up loads for the test: file C arrives twice at once, B is new, A and the unnamed file are stored.
    later = dt.datetime(2022, 6, 3)
    rows = [(*row[:6], name, load) for row in FILE_B for name, load in
            [(A, LOAD_B), (None, LOAD_B), (B, LOAD_B), ("C", LOAD_B), ("C", later)]]
    stored = _frame(spark, [(*row[:6], name, LOAD_A) for row in FILE_B[:1] for name in (A, None)])
    again = sales.files_loaded_again(_frame(spark, rows), stored)
    assert {r["file"] for r in again.collect()} == {A, None, "C"}
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    lake.append(stored, "bronze", "vendas")
    added = sales.merge_bronze_sales(lake, _frame(spark, rows)).groupBy("arquivo_origem", "data_carga").count().collect()
    assert {(r[0], r[1]): r[2] for r in added} == {(A, LOAD_B): 1, (None, LOAD_B): 1, (B, LOAD_B): 2, ("C", LOAD_B): 2}


def test_silver_from_bronze_equals_silver_from_landed(spark, small_dir):
    landed = input_table(spark, small_dir, "landed_sales")
    via_bronze = sales.silver_sales(sales.bronze_sales_rows(landed))
    direct = sales.silver_sales_from_landed(landed)
    assert via_bronze.exceptAll(direct).isEmpty() and direct.exceptAll(via_bronze).isEmpty()


def test_four_summaries_have_equal_totals(spark, small_dir):
    silver = sales.silver_sales_from_landed(input_table(spark, small_dir, "landed_sales"))
    totals = {name: table.agg(F.sum("qtd")).first()[0] for name, table in sales.summaries(silver).items()}
    assert len(set(totals.values())) == 1
    assert list(totals.values())[0] == silver.agg(F.sum("int_qtd_venda")).first()[0]


def test_rank_lines_have_no_gaps(spark, small_dir):
    ranked = sales.rank_lines_by_month(spark, small_dir)
    check = ranked.groupBy("ano", "mes").agg(F.count("*").alias("n"), F.max("rank").alias("m"),
                                             F.count_distinct("rank").alias("d"))
    assert check.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).isEmpty()


def test_lakehouse_keeps_old_version_when_a_write_fails(spark):
    lake = _lake(spark)
    good = spark.createDataFrame([(1,), (2,)], "qtd bigint")
    lake.overwrite(good, "gold", "t")
    bad = spark.createDataFrame([(1,)], "qtd bigint").select(
        F.when(F.col("qtd") > 0, F.col("qtd").cast("int") + F.lit(2147483647)).alias("qtd").cast("bigint"))
    try:
        lake.overwrite(bad, "gold", "t")
    except Exception:
        pass
    assert sorted(r[0] for r in lake.read("gold", "t").collect()) == [1, 2]
    lake.overwrite(good, "gold", "t")
    folder = lake.location("gold", "t")
    assert len([n for n in os.listdir(folder) if n.startswith("v")]) >= 2
    assert lake.read("gold", "t").count() == 2


def test_empty_partitioned_overwrite_stays_readable(spark):
    lake = _lake(spark)
    empty = spark.createDataFrame([], schemas.SILVER_SALES)
    lake.overwrite(empty, "silver", "vendas", partition_by=["ano"])
    stored = lake.read("silver", "vendas")
    assert stored.count() == 0 and sorted(stored.columns) == sorted(schemas.SILVER_SALES.fieldNames())
    full = sales.silver_sales(_frame(spark, FILE_A))
    lake.overwrite(full, "silver", "vendas", partition_by=["ano"])
    assert lake.read("silver", "vendas").count() == 6


def test_files_loaded_once_pass_without_a_comparison(spark):
    edited = [row[:5] + ("99", A, dt.datetime(2022, 6, 3)) for row in FILE_A]
    once, again = sales.by_repeated_loads(_frame(spark, FILE_A + FILE_B + edited))
    assert Counter(once.collect()) == Counter(_frame(spark, FILE_B).collect())
    assert Counter(again.collect()) == Counter(_frame(spark, FILE_A + edited).collect())
    assert "hashpartitioning" not in once._jdf.queryExecution().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_sales_are_found_without_sorting(spark):
    edited = [("1", "ALFA", "1", "PERFUMARIA", "2019-12-01", "12", A, LOAD_B), ("4", "GAMA", "1", "PERFUMARIA", "2019-12-01", None, A, LOAD_B)]
    latest = sales.latest_raw_sales(_frame(spark, FILE_A + edited + FILE_B))
    assert "Window" not in _plan(latest) and "SortAggregate" not in _plan(latest)
    kept = {(r["MARCA"], r["LINHA"]): (r["arquivo_origem"], r["data_carga"], r["int_qtd_venda"])
            for r in latest.where("DATA_VENDA = '2019-12-01'").collect()}
    assert kept == {("ALFA", "PERFUMARIA"): (B, LOAD_B, 11), ("GAMA", "PERFUMARIA"): (A, LOAD_B, None)}


def test_dimension_reads_names_only(spark, small_dir):
    landed = input_table(spark, small_dir, "landed_sales")
    dimension = sales.landed_dimension(landed)
    read = _plan(dimension)
    assert "QTD_VENDA" not in read and "arquivo_origem" not in read
    expected = sales.brand_line_dimension_rows(sales.silver_sales_from_landed(landed))
    assert sorted(map(str, dimension.collect())) == sorted(map(str, expected.collect()))
