"""Score the posts that still lack a usable sentiment reply, with any scorer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake import schemas
from mercalake.operators.batch_scoring import Scorer, score_batches
from mercalake.plans.inputs import input_table
from mercalake.plans.posts import silver_posts_from_hits
from mercalake.plans.sales import lake_for
from mercalake.plans.sentiment import (SERVICE_LANGUAGE, failed_replies, first_label, normalized_lexicon,
                                       score_text)
from mercalake.sources.tables import Lakehouse

LANGUAGE = "pt-BR"
EMPTY_TEXT = "InvalidDocument: Document text is empty."
_REPLIES = ("bronze", "scorer_replies")

#: Takes (id, text, language) and adds `label` and `error`, one of them null in every row.
TableScorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(lexicon: DataFrame) -> TableScorer:
    """Labels by the word lexicon; a text without any character but white space is an error."""
    def score(posts: DataFrame) -> DataFrame:
        empty = F.coalesce(F.regexp_replace("text", r"[\s\p{Z}]+", ""), F.lit("")) == ""
        return (score_text(posts, "text", SERVICE_LANGUAGE, lexicon)
                .withColumn("error", F.when(empty, EMPTY_TEXT)).withColumn("label", F.when(~empty, F.col("label"))))
    return score


def batch_scorer(factory: Callable[[], Scorer]) -> TableScorer:
    """Labels by a model of the caller's own, applied in batches; what it raises becomes the row's error."""
    def score(posts: DataFrame) -> DataFrame:
        return score_batches(posts, "text", "language", factory).withColumn("label", first_label(F.col("response")))
    return score


def pending_posts(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """(id, text, language, retried) of the posts without a reply, or with failed ones only."""
    failed = failed_replies(replies).select("id").distinct().withColumn("retried", F.lit(True))
    usable = replies.where(F.col("error").isNull() & (F.size("sentiment") > 0)).select("id")
    return (silver.where("id IS NOT NULL").join(usable, "id", "left_anti").groupBy("id").agg(F.max("msg").alias("text"))
            .join(failed, "id", "left")
            .select("id", "text", F.lit(LANGUAGE).alias("language"), F.coalesce("retried", F.lit(False)).alias("retried")))


def score_pending_posts(spark: SparkSession, tables_dir: str, scorer: TableScorer | None = None,
                        lake: Lakehouse | None = None) -> DataFrame:
    """Score pending posts and store the outcomes as replies, in place of their failed ones.

    Replies stored by an earlier run count, so a second run meets only the posts that failed.
    """
    lake = lake_for(spark, lake, "pending-scores")
    replies = lake.read(*_REPLIES, schemas.SCORER_REPLIES)
    if replies is None:
        replies = input_table(spark, tables_dir, "scorer_replies")
    scorer = scorer or lexicon_scorer(normalized_lexicon(input_table(spark, tables_dir, "sentiment_lexicon")))
    pending = pending_posts(silver_posts_from_hits(input_table(spark, tables_dir, "search_hits")), replies)
    scored = scorer(pending).select("id", "language", "label", "error", "retried")
    lake.overwrite(scored, "reports", "scored_posts")
    scored = lake.read("reports", "scored_posts")
    document = F.struct(F.col("label").alias("sentiment"), *(F.lit(None).cast("double").alias(name)
                                                             for name in ("positive", "neutral", "negative")))
    outcomes = scored.select("id", "language", F.when(F.col("label").isNotNull(), F.array(document)).alias("sentiment"),
                             "error", F.current_timestamp().alias("scored_at"))
    lake.overwrite(replies.join(scored.select("id"), "id", "left_anti").unionByName(outcomes), *_REPLIES)
    return scored
