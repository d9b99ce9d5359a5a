"""Posts that name a brand in a spelling the search by exact words misses: without accents, or run together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.functions import folded_tokens, tokens
from mercalake.operators.keyword import match_keys
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import latest_copies
from mercalake.plans.sales_changes import unified_names
from mercalake.session import StoredTables


def loose_mentions(posts: DataFrame, brands: DataFrame, tables: StoredTables) -> DataFrame:
    """(str_marca, id, found_as): posts in which neighbouring words, joined, spell the brand's joined words.

    Accents and case don't count. `found_as` is the first such place. Each word of a text is looked up
    among the beginnings of brand names, so only places where a name may begin are compared. Those are
    stored in `tables`: knowing how few they are, Spark sends them to the texts instead of shuffling all words.
    """
    names = (brands.select("str_marca", F.array_join(folded_tokens(F.col("str_marca")), "").alias("name"))
             .where("name != ''"))
    sizes = F.sequence(F.lit(1), F.length("name"))
    beginnings = tables.store(names.select("*", F.explode(F.transform(
        sizes, lambda n: F.substring("name", F.lit(1), n))).alias("word")))
    longest = names.agg(F.max(F.length("name"))).first()[0] or 1
    # A name of n characters spans n words at most, so each word takes no more than those along.
    words = posts.select("id", folded_tokens(F.col("text")).alias("words"))
    places = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word"), F.slice(
        "words", at + 1, F.lit(longest)).alias("following")))
    placed = words.select("id", F.inline(places))
    tried = F.filter(F.sequence(F.lit(1), F.size("following")),
                     lambda n: F.array_join(F.slice("following", F.lit(1), n), "") == F.col("name"))
    return (placed.join(beginnings, "word").where(F.array_join("following", "").startswith(F.col("name"))).withColumn("n", F.get(tried, F.lit(0))).where("n IS NOT NULL")
            .groupBy("str_marca", "id")
            .agg(F.min(F.struct("at", F.array_join(F.slice("following", F.lit(1), F.col("n")), " ").alias("found_as")))
                 ["found_as"].alias("found_as")))


def missed_mentions(posts: DataFrame, brands: DataFrame) -> DataFrame:
    """Loose mentions in posts that don't hold all words of the brand's name as written."""
    tables = StoredTables(posts.sparkSession, "missed-mentions")
    posts = tables.store(posts.select("id", "text"))  # read three times
    docs = posts.select("id", tokens(F.col("text")).alias("_words"))
    names = brands.select("str_marca", tokens(F.col("str_marca")).alias("_kw")).where(F.size("_kw") > 0)
    exact = match_keys(docs, "_words", names, ["str_marca"], "_kw").select("str_marca", "id")
    return loose_mentions(posts, brands, tables).join(exact, ["str_marca", "id"], "left_anti")


def missed_brand_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every brand and post that names it without its accents or run together as a hashtag."""
    return missed_mentions(latest_copies(input_table(spark, tables_dir, "posts")),
                           unified_names(input_table(spark, tables_dir, "landed_sales"), "marca"))
