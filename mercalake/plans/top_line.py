"""The month's best-selling line and the newest posts about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercalake.functions import flatten_newlines, search_phrase, tokens
from mercalake.operators.keyword import newest_matches
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import NEWEST, SEARCH_LIMIT, searchable_posts
from mercalake.plans.sales import best_lines, lake_for, line_month_totals
from mercalake.plans.sentiment import normalized_lexicon, score_text
from mercalake.session import StoredTables
from mercalake.sources.tables import Lakehouse

TOP_LINE_COLUMNS = ["id", "usuario", "msg", "dt_tweet", "str_linha"]


def posts_about_best_line(line_month: DataFrame, posts: DataFrame, keyword: str, year: int,
                          month: int, k: int = SEARCH_LIMIT, lang: str = "pt",
                          tables: StoredTables | None = None) -> DataFrame:
    """The `k` newest posts holding every token of `keyword` and the month's best line.

    The best line stays a one-row DataFrame and becomes the key table of the keyword
    search, so nothing passes through the driver; an empty month gives no rows.
    """
    best = best_lines(line_month, year, month)
    keys = best.select(F.col("str_linha"),
                       tokens(search_phrase(F.lit(keyword), F.col("str_linha"))).alias("_kw"))
    found = newest_matches(searchable_posts(posts, lang), "_words", keys, ["str_linha"], "_kw",
                           NEWEST, k, tables)
    return found.select("id", "usuario", flatten_newlines(F.col("mensagem")).alias("msg"),
                        F.to_date("data").alias("dt_tweet"), "str_linha")


def top_line_posts(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 12,
                   keyword: str = "Lumiara", k: int = SEARCH_LIMIT,
                   lake: Lakehouse | None = None) -> DataFrame:
    """Publish the newest posts about a month's best-selling line (gold `tweets_linhas_mais_vendidas`)."""
    lake = lake_for(spark, lake, "top-line")
    rows = posts_about_best_line(line_month_totals(spark, tables_dir),
                                 input_table(spark, tables_dir, "posts"), keyword, year, month, k)
    lake.overwrite(rows, "gold", "tweets_linhas_mais_vendidas")
    return lake.read("gold", "tweets_linhas_mais_vendidas")


def sentiment_mix(top_posts: DataFrame, lexicon: DataFrame, lang: str = "pt") -> DataFrame:
    """Labels of the top-line posts: rows per label and their share of all rows."""
    scored = score_text(top_posts, "msg", lang, lexicon)
    counts = scored.groupBy("str_linha", "label").agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    # At most five label rows: a window over all of them is cheap.
    total = F.sum("posts").over(Window.partitionBy())
    return counts.withColumn("share", F.col("posts") / total)


def best_line_sentiment(spark: SparkSession, tables_dir: str, year: int = 2019, month: int = 12,
                        keyword: str = "Lumiara") -> DataFrame:
    """The sentiment mix of the posts published about the month's best-selling line."""
    rows = posts_about_best_line(line_month_totals(spark, tables_dir),
                                 input_table(spark, tables_dir, "posts"), keyword, year, month)
    return sentiment_mix(rows, normalized_lexicon(input_table(spark, tables_dir, "sentiment_lexicon")))
