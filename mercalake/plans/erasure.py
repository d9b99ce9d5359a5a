"""Erase an author's posts from every table that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from mercalake.plans.inputs import input_table
from mercalake.plans.posts import silver_posts_from_hits
from mercalake.plans.sales import lake_for, line_month_totals
from mercalake.plans.sentiment import gold_posts_rows
from mercalake.plans.top_line import posts_about_best_line
from mercalake.session import StoredTables
from mercalake.sources.tables import Lakehouse

LAYER = "erased"


def author_posts(posts: DataFrame, screen_name: str) -> DataFrame:
    """Ids of all posts written under a handle, compared exactly."""
    return posts.where((F.col("user.screen_name") == screen_name) & F.col("id").isNotNull()).select("id").distinct()


def erase_posts(lake: Lakehouse, tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Write every table anew without the rows of the given posts; returns (table_name, removed, kept).

    The rows that go are never written, so no file of the lakehouse holds them. They are counted while the
    others are written, so that every table is worked out once.
    """
    gone = ids.select("id", F.lit(True).alias("_gone")).distinct()
    counts = []
    for name, table in tables.items():
        count = Observation()
        marked = table.join(gone, "id", "left").observe(count, F.count("_gone").alias("removed"), F.count(F.lit(1)).alias("before"))
        lake.overwrite(marked.where("_gone IS NULL").select(*table.columns), LAYER, name)
        counts.append((name, count.get["removed"], count.get["before"] - count.get["removed"]))
    return lake.spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


def erase_author(spark: SparkSession, tables_dir: str, screen_name: str = "ofertas_relampago_br",
                 lake: Lakehouse | None = None) -> DataFrame:
    """Remove an author's posts from the four input tables, silver and gold posts and the top-line posts.

    Input folders are left as they are: the cleaned tables are written to the lakehouse, to be put
    in their place. No other post moves up into the top-line posts.
    """
    read = lambda name: input_table(spark, tables_dir, name)
    tables = {name: read(name) for name in ("posts", "search_hits", "scorer_replies", "sentiment_labels")}
    found = StoredTables(spark, "erasure")
    silver = found.store(silver_posts_from_hits(tables["search_hits"]))
    tables |= {"silver_tweets": silver,
               "gold_tweets": gold_posts_rows(spark, tables_dir, silver),
               "tweets_linhas_mais_vendidas": posts_about_best_line(line_month_totals(spark, tables_dir), tables["posts"],
                                                                    "Lumiara", 2019, 12, tables=found)}
    # The counts are stored and everything else that was stored on the way is removed, the author's posts with it.
    ids = found.store(author_posts(tables["posts"], screen_name))
    return found.finish(erase_posts(lake_for(spark, lake, "erasure"), tables, ids))
