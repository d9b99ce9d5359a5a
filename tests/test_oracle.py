"""Each job with DuckDB SQL stating its result returns exactly those rows, on two data sets."""

from __future__ import annotations

import pytest

from mercalake.plans import (erasure, pending_scores, posts, sales,
                             sentiment, top_line)
from mercalake.plans.expected_sql import ORACLE_SQL
from tests.compare import assert_same_rows

QUERIES = {
    "score_pending_posts": pending_scores.score_pending_posts,
    "erase_author": erasure.erase_author,
    "bronze_sales_load": sales.bronze_sales_load,
    "silver_sales_refresh": sales.silver_sales_refresh,
    "sales_by_month": sales.sales_by_month,
    "sales_by_brand_line": sales.sales_by_brand_line,
    "sales_by_brand_month": sales.sales_by_brand_month,
    "sales_by_line_month": sales.sales_by_line_month,
    "rank_lines_by_month": sales.rank_lines_by_month,
    "best_line_by_month": sales.best_line_by_month,
    "brand_line_dimension": sales.brand_line_dimension,
    "sales_fact": sales.sales_fact,
    "gold_sales_refresh": sales.gold_sales_refresh,
    "flatten_posts": posts.flatten_posts,
    "bronze_posts_load": posts.bronze_posts_load,
    "silver_posts_refresh": posts.silver_posts_refresh,
    "posts_per_search_key": posts.posts_per_search_key,
    "unseen_posts": posts.unseen_posts,
    "quarantine_posts": posts.quarantine_posts,
    "late_posts_report": posts.late_posts_report,
    "first_label_of_replies": sentiment.first_label_of_replies,
    "failed_scores": sentiment.failed_scores,
    "label_conflicts": sentiment.label_conflicts,
    "post_key_mismatch": posts.post_key_mismatch,
    "gold_posts_from_replies": sentiment.gold_posts_from_replies,
    "score_posts_lexicon": sentiment.score_posts_lexicon,
    "gold_posts_lexicon": sentiment.gold_posts_lexicon,
    "lexicon_vs_service_agreement": sentiment.lexicon_vs_service_agreement,
    "line_sentiment_by_month": sentiment.line_sentiment_by_month,
    "search_posts_by_key": posts.search_posts_by_key,
    "top_line_posts": top_line.top_line_posts,
    "best_line_sentiment": top_line.best_line_sentiment,
    "brand_sentiment_vs_sales": sentiment.brand_sentiment_vs_sales,
    "line_sales_and_mentions": sentiment.line_sales_and_mentions,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql_small(spark, small_dir, name):
    assert_same_rows(QUERIES[name](spark, small_dir), small_dir, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql_odd_rows(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), odd_dir, ORACLE_SQL[name])
