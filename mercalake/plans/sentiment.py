"""Sentiment: lexicon scoring, service replies, gold posts and sentiment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.functions import normalized, strip_white, tokens
from mercalake.functions.sentiment import (FLAG_OF_POLARITY, NEGATIVE, NEGATOR, POSITIVE, polarity_label,
                                           word_polarity)
from mercalake.operators import insert_missing
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import latest_copies, silver_posts_from_hits
from mercalake.plans.sales import (DIMENSION_COLUMNS, SUMMARIES, brand_line_dimension_rows, lake_for, landed_dimension,
                                   silver_sales_from_landed, sum_quantity)
from mercalake.session import StoredTables
from mercalake.sources.tables import Lakehouse

GOLD_POST_KEY = ["chave", "id", "usuario", "msg", "dt_tweet"]
GOLD_POST_COLUMNS = ["chave", "id", "usuario", "msg", "sentiment", "dt_tweet", "data_carga"]
SERVICE_LANGUAGE = "pt"


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """(lang, term, flags): terms trimmed, NFC, lower case; repeats collapse and a term
    listed with several polarities carries all of them."""
    flag = F.coalesce(*[F.when(F.lower(strip_white(F.col("polarity"))) == p, F.lit(b))
                        for p, b in FLAG_OF_POLARITY.items()], F.lit(0))
    return (lexicon.select(strip_white(F.col("lang")).alias("lang"),
                           normalized(strip_white(F.col("term"))).alias("term"), flag.alias("flag"))
            .where(F.col("term").isNotNull() & (F.col("term") != "") & (F.col("flag") > 0))
            .groupBy("lang", "term").agg(F.bit_or("flag").alias("flags")))


def score_text(df: DataFrame, text_col: str, lang, lexicon: DataFrame, prefix: str = "") -> DataFrame:
    """Add `positives`, `negatives` and `label` for the text in `text_col`.

    `lang` is a column or a language code, `lexicon` a table as `normalized_lexicon` gives it.
    Tokens are the NFC, lower-case runs of letters and digits; each lexicon word of the post's
    language counts once for its polarity, reversed when the token just before it is a negator.
    Null text gives null counts and label. Tokens are joined to the lexicon, so only words it
    holds are shuffled, and equal texts are counted once under their digest.
    """
    text, lang_col = F.col(text_col), F.lit(lang) if isinstance(lang, str) else lang
    keyed = df.withColumn("_text", F.sha2(F.concat(lang_col, F.lit("\u0001"), text), 256))
    words = keyed.where("_text IS NOT NULL").select(
        "_text", lang_col.alias("lang"), F.posexplode(tokens(text)).alias("_at", "term"))
    # A negator marks the position after its own, where it reverses whatever word stands there.
    flags = F.col("flags")
    marks = F.array(F.struct(F.col("_at").alias("at"), flags.bitwiseAND(F.lit(POSITIVE | NEGATIVE)).alias("flags")),
                    F.struct((F.col("_at") + 1).alias("at"), flags.bitwiseAND(F.lit(NEGATOR)).alias("flags")))
    found = (words.join(lexicon, ["lang", "term"]).select("_text", F.inline(marks)).where("flags != 0")
             .groupBy("_text", "at").agg(F.bit_or("flags").alias("flags")))
    positive, negative = word_polarity(flags)
    counts = found.groupBy("_text").agg(F.sum(positive).alias("_positive"), F.sum(negative).alias("_negative"))
    scored = keyed.join(counts, "_text", "left")
    for name, count in (("positives", "_positive"), ("negatives", "_negative")):
        scored = scored.withColumn(prefix + name, F.when(text.isNotNull(), F.coalesce(count, F.lit(0))).cast("int"))
    label = polarity_label(text, F.col(f"{prefix}positives"), F.col(f"{prefix}negatives"))
    return scored.withColumn(f"{prefix}label", label).drop("_text", "_positive", "_negative")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_lexicon(input_table(spark, tables_dir, "sentiment_lexicon"))


def scored_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Latest copy of every post, labelled in its own language."""
    latest = latest_copies(posts).select("id", "lang", "text")
    return score_text(latest, "text", F.col("lang"), lexicon).select(
        "id", "lang", "label", "positives", "negatives")


def score_posts_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every post positive, negative, mixed or neutral with the word lexicon."""
    return scored_posts(input_table(spark, tables_dir, "posts"), _lexicon(spark, tables_dir))


# ---------------------------------------------------------------- service replies


def first_label(sentiment: F.Column) -> F.Column:
    """The label of the first document of a reply; null for a null or empty array."""
    return F.get(sentiment, 0).getField("sentiment")


def reply_labels(replies: DataFrame) -> DataFrame:
    return replies.select("id", first_label(F.col("sentiment")).alias("label"),
                          F.when(F.col("sentiment").isNotNull(), F.size("sentiment")).cast("int")
                          .alias("n_documents"), "error")


def first_label_of_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment label of each reply of the hosted sentiment service."""
    return reply_labels(input_table(spark, tables_dir, "scorer_replies"))


def failed_replies(replies: DataFrame) -> DataFrame:
    empty = F.col("sentiment").isNull() | (F.size("sentiment") == 0)
    return (replies.where(F.col("error").isNotNull() | empty)
            .select("id", "error", F.when(F.col("error").isNotNull(), "error").otherwise("empty")
                    .alias("reason"), "scored_at"))


def failed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose sentiment call failed or returned nothing, with the error."""
    return failed_replies(input_table(spark, tables_dir, "scorer_replies"))


def agreement(lexicon_labels: DataFrame, service_labels: DataFrame) -> DataFrame:
    joined = (lexicon_labels.select("id", F.col("label").alias("lexicon_label"))
              .join(service_labels.select("id", F.col("label").alias("service_label")), "id")
              .where(F.col("lexicon_label").isNotNull() & F.col("service_label").isNotNull()))
    return (joined.groupBy("service_label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                 F.count(F.when(F.col("lexicon_label") == F.col("service_label"), 1))
                 .cast("bigint").alias("agree"))
            .withColumn("share", F.col("agree") / F.col("posts")))


def lexicon_vs_service_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lexicon label agrees with the service's label, per service label."""
    return agreement(score_posts_lexicon(spark, tables_dir), first_label_of_replies(spark, tables_dir))


# ---------------------------------------------------------------- gold posts


def merge_gold_posts(lake: Lakehouse, silver: DataFrame, label_unseen) -> DataFrame:
    """Label silver posts whose id is not in gold yet and insert them into gold `tweets`.

    `label_unseen(df)` adds a `sentiment` column. Only unseen ids are labelled; the insert
    is keyed on (chave, id, usuario, msg, dt_tweet). Returns the inserted rows.
    """
    gold = lake.read("gold", "tweets")
    unseen = silver if gold is None else silver.join(gold.select("id"), "id", "left_anti")
    labelled = label_unseen(unseen).select(*GOLD_POST_COLUMNS)
    new_rows = insert_missing(gold, labelled, GOLD_POST_KEY)
    lake.append(new_rows, "gold", "tweets")
    return new_rows


def lexicon_labeller(lexicon: DataFrame, lang: str = SERVICE_LANGUAGE):
    def label(df: DataFrame) -> DataFrame:
        scored = score_text(df, "msg", lang, lexicon, prefix="_")
        return scored.withColumn("sentiment", F.col("_label")).drop("_label", "_positives", "_negatives")
    return label


def reply_labeller(replies: DataFrame):
    labels = replies.select("id", first_label(F.col("sentiment")).alias("sentiment"))

    def label(df: DataFrame) -> DataFrame:
        return df.join(labels, "id", "left")
    return label


def gold_posts_lexicon(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Score unseen silver posts with the lexicon and insert them into gold `tweets`."""
    lake = lake_for(spark, lake, "gold-posts")
    silver = silver_posts_from_hits(input_table(spark, tables_dir, "search_hits"))
    merge_gold_posts(lake, silver, lexicon_labeller(_lexicon(spark, tables_dir)))
    return lake.read("gold", "tweets")


def gold_posts_from_replies(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold `tweets` labelled with the recorded replies of the hosted service."""
    lake = lake_for(spark, lake, "gold-posts-replies")
    silver = silver_posts_from_hits(input_table(spark, tables_dir, "search_hits"))
    merge_gold_posts(lake, silver, reply_labeller(input_table(spark, tables_dir, "scorer_replies")))
    return lake.read("gold", "tweets")


def gold_posts_rows(spark: SparkSession, tables_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Gold posts of a first run (every silver row, lexicon-labelled), without writing.

    A caller that has the silver posts already can give them.
    """
    if silver is None:
        silver = silver_posts_from_hits(input_table(spark, tables_dir, "search_hits"))
    return lexicon_labeller(_lexicon(spark, tables_dir))(silver).select(*GOLD_POST_COLUMNS)


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_dimension(input_table(spark, tables_dir, "landed_sales"))


def sentiment_by_line_month(gold: DataFrame, dimension: DataFrame) -> DataFrame:
    lines = dimension.where(F.col("chave").isNotNull()).select("chave", "str_linha").distinct()
    return (gold.join(lines, "chave")
            .groupBy("str_linha", F.year("dt_tweet").cast("int").alias("ano"),
                     F.month("dt_tweet").cast("int").alias("mes"), "sentiment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                 F.count_distinct("id").cast("bigint").alias("distinct_posts")))


def line_sentiment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts per product line, month and sentiment label."""
    return sentiment_by_line_month(gold_posts_rows(spark, tables_dir), _dimension(spark, tables_dir))


def brand_sentiment_and_sales(brand_line: DataFrame, gold: DataFrame, dimension: DataFrame) -> DataFrame:
    sales = brand_line.where(F.col("str_marca").isNotNull()).groupBy("str_marca").agg(
        F.sum("qtd").cast("bigint").alias("qtd"))
    brands = dimension.where(F.col("chave").isNotNull() & F.col("str_marca").isNotNull()) \
        .select("chave", "str_marca").distinct()
    counts = [F.count(F.when(F.col("sentiment") == label, 1)).cast("bigint").alias(label)
              for label in ("positive", "negative", "mixed", "neutral")]
    mentions = (gold.join(brands, "chave").groupBy("str_marca")
                .agg(F.count(F.lit(1)).cast("bigint").alias("posts"), *counts))
    zero = F.lit(0).cast("bigint")
    return (sales.join(mentions, "str_marca", "full")
            .select("str_marca", "qtd", *[F.coalesce(c, zero).alias(c) for c in
                                          ("posts", "positive", "negative", "mixed", "neutral")]))


def _dimension_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity of each dimension row, stored: totals and dimension both come from this small table."""
    silver = silver_sales_from_landed(input_table(spark, tables_dir, "landed_sales"))
    return StoredTables(spark, "dimension-months").store(sum_quantity(silver, [*DIMENSION_COLUMNS, "ano", "mes"]))


def brand_sentiment_vs_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's total quantity sold beside the sentiment of posts about it."""
    months = _dimension_months(spark, tables_dir)
    brand_line = sum_quantity(months, SUMMARIES["tabela2_marca_linha"], "qtd")
    return brand_sentiment_and_sales(brand_line, gold_posts_rows(spark, tables_dir),
                                     brand_line_dimension_rows(months))


def label_disagreements(labels: DataFrame) -> DataFrame:
    return (labels.groupBy("id")
            .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                 F.array_sort(F.collect_set("annotator")).alias("annotators"))
            .where(F.size("labels") > 1))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose hand labels disagree between annotators."""
    return label_disagreements(input_table(spark, tables_dir, "sentiment_labels"))


def sales_beside_mentions(line_month: DataFrame, gold: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per line and month: quantity sold beside the scored posts about the line that month."""
    lines = dimension.where(F.col("chave").isNotNull()).select("chave", "str_linha").distinct()
    posts = (gold.join(lines, "chave")
             .groupBy("str_linha", F.year("dt_tweet").cast("int").alias("ano"),
                      F.month("dt_tweet").cast("int").alias("mes"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                  F.count(F.when(F.col("sentiment") == "positive", 1)).cast("bigint").alias("positive"),
                  F.count(F.when(F.col("sentiment") == "negative", 1)).cast("bigint").alias("negative")))
    sales = line_month.where(F.col("str_linha").isNotNull() & F.col("ano").isNotNull()
                             & F.col("mes").isNotNull())
    zero = F.lit(0).cast("bigint")
    return (sales.join(posts, ["str_linha", "ano", "mes"], "full")
            .select("str_linha", "ano", "mes", "qtd",
                    *[F.coalesce(c, zero).alias(c) for c in ("posts", "positive", "negative")]))


def line_sales_and_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product line's monthly quantity sold beside the posts about it that month."""
    months = _dimension_months(spark, tables_dir)
    line_month = sum_quantity(months, SUMMARIES["tabela4_linha_ano_mes"], "qtd")
    return sales_beside_mentions(line_month, gold_posts_rows(spark, tables_dir),
                                 brand_line_dimension_rows(months))
