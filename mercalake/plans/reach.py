"""How many people wrote about each product line, for any span of months, from stored monthly sketches.

Distinct authors don't add up over months, but sketches of them do. One HyperLogLog sketch per line and
month therefore answers every span without posts being read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercalake.functions import tokens
from mercalake.operators.keyword import match_keys
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import latest_copies
from mercalake.plans.sales import lake_for
from mercalake.plans.sales_changes import unified_names
from mercalake.sources.tables import Lakehouse

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB per line and month.
SKETCH_BITS = 14
MONTHLY = ("gold", "alcance_linha_mes")
MONTHS = ("gold", "meses_com_posts")


def _month(time: str) -> F.Column:
    return F.trunc(F.to_date(time), "month")


def monthly_reach(posts: DataFrame, lines: DataFrame) -> DataFrame:
    """(str_linha, month, posts, authors): posts that hold all words of a line's name, and a sketch of their authors.

    `posts` holds each post once. Posts without an author count as posts only.
    """
    docs = posts.select(_month("created_at").alias("month"), F.col("user.screen_name").alias("author"),
                        tokens(F.col("text")).alias("_words"))
    names = lines.select("str_linha", tokens(F.col("str_linha")).alias("_kw")).where(F.size("_kw") > 0)
    return (match_keys(docs, "_words", names, ["str_linha"], "_kw").groupBy("str_linha", "month")
            .agg(F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors")))


def reach_of_spans(monthly: DataFrame, months: list[datetime.date]) -> DataFrame:
    """(str_linha, first_month, last_month, posts, authors) for every span of `months` with a mention.

    A line's sketches are merged once for each pair of months that mention it; spans that begin or end
    in months without a mention share the result of the pair inside them.
    """
    if not months:
        return monthly.select("str_linha", F.col("month").alias("first_month"), F.col("month").alias("last_month"),
                              "posts", F.lit(0.0).alias("authors")).limit(0)
    calendar = F.array(*(F.lit(month) for month in sorted(months)))
    of_line = Window.partitionBy("str_linha").orderBy("at")
    placed = monthly.withColumn("at", F.array_position(calendar, F.col("month")).cast("int"))
    begins = F.struct((F.lag("at", 1, 0).over(of_line) + 1).alias("earliest"), F.col("at").alias("begin"))
    pairs = (placed.withColumn("begins", begins).withColumn("until", F.lead("at", 1, len(months) + 1).over(of_line) - 1)
             .withColumn("begins", F.collect_list("begins").over(of_line)).select("*", F.inline("begins")))
    so_far = Window.partitionBy("str_linha", "begin").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    merged = pairs.select("str_linha", "earliest", "begin", "at", "until", F.sum("posts").over(so_far).alias("posts"),
                          F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).cast("double").alias("authors"))
    return (merged.withColumn("first", F.explode(F.sequence("earliest", "begin")))
            .withColumn("last", F.explode(F.sequence("at", "until")))
            .select("str_linha", F.element_at(calendar, F.col("first")).alias("first_month"),
                    F.element_at(calendar, F.col("last")).alias("last_month"), "posts", "authors"))


def stored_reach(lake: Lakehouse) -> DataFrame:
    """The reach of every line in every span of months, from the stored sketches alone."""
    # One entry per calendar month, however many posts there are.
    months = [row["month"] for row in lake.read(*MONTHS).collect()]
    return reach_of_spans(lake.read(*MONTHLY), months)


def line_reach_by_period(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Store each line's posts and author sketch per month; returns its reach in every span of months."""
    lake = lake_for(spark, lake, "line-reach")
    posts = latest_copies(input_table(spark, tables_dir, "posts"))
    lake.overwrite(monthly_reach(posts, unified_names(input_table(spark, tables_dir, "landed_sales"), "linha")), *MONTHLY)
    lake.overwrite(posts.select(_month("created_at").alias("month")).where("month IS NOT NULL").distinct(), *MONTHS)
    return stored_reach(lake)
