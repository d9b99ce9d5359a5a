"""Posts: flattening, bronze merge of search results, silver cleaning, keyword search and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake import schemas
from mercalake.functions import (composite_key, flatten_newlines, search_phrase, strip_spaces,
                                 tokens)
from mercalake.operators import insert_missing, keep_max, top_k_per_group
from mercalake.operators.graph import connected_components
from mercalake.operators.keyword import newest_matches
from mercalake.plans.inputs import input_table
from mercalake.plans.sales import lake_for, landed_dimension
from mercalake.plans.sales_reports import search_keys
from mercalake.sources.tables import Lakehouse

BRONZE_POST_COLUMNS = schemas.BRONZE_POSTS.fieldNames()
SILVER_POST_COLUMNS = schemas.SILVER_POSTS.fieldNames()
# Raw identity of a found post: the same post, author name, text and time under one key.
SILVER_POST_KEY = ["id", "usuario", "mensagem", "data", "marca", "linha"]
SEARCH_LIMIT = 50
LATE_AFTER_SECONDS = 2 * 3600


# ---------------------------------------------------------------- raw post records


def flatten(posts: DataFrame) -> DataFrame:
    """One flat row per record: user name, text unchanged, post time, language, arrival."""
    return posts.select("id", F.col("user.name").alias("usuario"), F.col("text").alias("mensagem"),
                        F.col("created_at").alias("data"), "lang", "received_at")


def _copy_tiebreak() -> list[Column]:
    # Final tie-breakers so that copies equal on the stated order are still chosen one way.
    return [F.col("created_at"), F.col("lang"), F.col("user.screen_name")]


def latest_copies(posts: DataFrame) -> DataFrame:
    """Each post id once: the copy received last, then the greatest text, then user name."""
    return keep_max(posts, ["id"], [F.col("received_at"), F.col("text"), F.col("user.name"),
                                    *_copy_tiebreak()])


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Each post id once: the first delivery (smallest arrival), then greatest text, user name."""
    return keep_max(posts, ["id"], [-F.unix_micros("received_at"), F.col("text"), F.col("user.name"),
                                    *_copy_tiebreak()])


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "posts")


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw post records, read with a declared schema, one flat row each."""
    return flatten(_posts(spark, tables_dir))


# ---------------------------------------------------------------- bronze and silver


def merge_bronze_posts(lake: Lakehouse, batches: DataFrame) -> DataFrame:
    """Insert-only merge of search-result batches into bronze `tweets`, on all eight columns.

    Load time is part of the key, so a post found again at a later load is stored again;
    rerunning a merged batch adds nothing; an empty batch is valid. Returns the new rows.
    """
    incoming = batches.select(*BRONZE_POST_COLUMNS)
    new_rows = insert_missing(lake.read("bronze", "tweets"), incoming, BRONZE_POST_COLUMNS)
    lake.append(new_rows, "bronze", "tweets")
    return new_rows


def silver_posts(bronze: DataFrame) -> DataFrame:
    """Cleaned posts with a brand-line key, one row per raw identity from its latest load.

    The kept row is the latest load (then the greatest file); only its load time is used.
    `chave` trims spaces from brand and line as sales do, so both sides build equal keys.
    """
    latest = bronze.groupBy(*SILVER_POST_KEY).agg(F.max("data_carga").alias("data_carga"))
    return latest.select(
        composite_key(strip_spaces(F.col("marca")), strip_spaces(F.col("linha"))).alias("chave"),
        "id", "usuario", flatten_newlines(F.col("mensagem")).alias("msg"),
        F.to_date("data").alias("dt_tweet"), "data_carga")


def refresh_silver_posts(lake: Lakehouse) -> DataFrame | None:
    """Overwrite silver `tweets` from bronze; None (nothing written) when bronze is missing or empty."""
    bronze = lake.read_non_empty("bronze", "tweets")
    if bronze is None:
        return None
    lake.overwrite(silver_posts(bronze), "silver", "tweets")
    return lake.read("silver", "tweets")


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return input_table(spark, tables_dir, "search_hits")


def silver_posts_from_hits(hits: DataFrame) -> DataFrame:
    """Silver posts when bronze holds every search result once (first build)."""
    return silver_posts(hits.select(*BRONZE_POST_COLUMNS))


def bronze_posts_load(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Merge every search-result batch into bronze `tweets` and return the stored rows."""
    lake = lake_for(spark, lake, "bronze-posts")
    merge_bronze_posts(lake, _hits(spark, tables_dir))
    return lake.read("bronze", "tweets")


def silver_posts_refresh(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Clean and deduplicate the search results into silver `tweets`.

    Without any search results the stored table stays as it is.
    """
    lake = lake_for(spark, lake, "silver-posts")
    hits = _hits(spark, tables_dir)
    rows = silver_posts_from_hits(hits)
    if not hits.isEmpty():
        lake.overwrite(rows, "silver", "tweets")
    return lake.read_or_empty("silver", "tweets", rows.schema)


# ---------------------------------------------------------------- keyword search


def searchable_posts(posts: DataFrame, lang: str = "pt") -> DataFrame:
    """Latest copy of each post in one language, with non-null text, and its word tokens."""
    latest = latest_copies(posts).where((F.col("lang") == lang) & F.col("text").isNotNull())
    return latest.select("id", F.col("user.name").alias("usuario"), F.col("text").alias("mensagem"),
                         F.col("created_at").alias("data"), tokens(F.col("text")).alias("_words"))


# Posts are ranked by time, then id, both descending.
NEWEST = ["data", "id"]


def search_posts(posts: DataFrame, keys: DataFrame, k: int = SEARCH_LIMIT,
                 lang: str = "pt") -> DataFrame:
    """For each (marca, linha) key, the `k` newest posts in `lang` holding every key token."""
    key_words = keys.select("marca", "linha",
                            tokens(search_phrase(F.col("marca"), F.col("linha"))).alias("_kw"))
    found = newest_matches(searchable_posts(posts, lang), "_words", key_words, ["marca", "linha"],
                           "_kw", NEWEST, k)
    return found.select("marca", "linha", "id", "usuario", "mensagem", "data")


def search_posts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 50 newest Portuguese posts naming both brand and line, per distinct sales key."""
    keys = search_keys(input_table(spark, tables_dir, "landed_sales")).select("marca", "linha").distinct()
    return search_posts(_posts(spark, tables_dir), keys)


def search_counts(hits: DataFrame) -> DataFrame:
    """Rows and distinct posts per search (file, load, brand, line); flags capped searches."""
    return (hits.groupBy("arquivo_origem", "data_carga", "marca", "linha")
            .agg(F.count(F.lit(1)).cast("bigint").alias("hits"),
                 F.count_distinct("id").cast("bigint").alias("posts"))
            .withColumn("capped", F.col("posts") >= SEARCH_LIMIT))


def posts_per_search_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each search returned per load, flagging searches that hit the cap."""
    return search_counts(_hits(spark, tables_dir))


# ---------------------------------------------------------------- reports


def unseen_by(silver: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Silver rows whose id is not among `seen_ids` (repeats kept)."""
    return silver.join(seen_ids.select("id"), "id", "left_anti").select(*SILVER_POST_COLUMNS)


def unseen_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver posts the sentiment service has not replied to (failed replies count as seen)."""
    silver = silver_posts_from_hits(_hits(spark, tables_dir))
    return unseen_by(silver, input_table(spark, tables_dir, "scorer_replies"))


def post_problems(posts: DataFrame) -> DataFrame:
    """Records that cannot be searched or scored, with reasons in a fixed order."""
    blank = F.regexp_replace(F.col("text"), r"[\s\p{Z}]+", "") == ""
    checks = [
        ("text", F.col("text").isNull() | blank),
        ("lang", F.col("lang").isNull()),
        ("user", F.col("user").isNull() | F.col("user.name").isNull()),
        ("time", F.col("created_at") > F.col("received_at")),
    ]
    reasons = F.concat_ws(",", *[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks])
    return (posts.select("id", "created_at", "received_at", reasons.alias("reasons"))
            .where(F.col("reasons") != ""))


def quarantine_posts(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Set aside unusable post records with reasons; written to `quarantine/posts`."""
    lake = lake_for(spark, lake, "quarantine-posts")
    lake.overwrite(post_problems(_posts(spark, tables_dir)), "quarantine", "posts")
    return lake.read("quarantine", "posts")


def late_arrivals(posts: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """First deliveries that reached the collector more than `after_seconds` after posting."""
    first = first_deliveries(posts)
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (first.where(delay > after_seconds * 1_000_000)
            .select("id", "created_at", "received_at",
                    F.floor(delay / 60_000_000).cast("bigint").alias("delay_minutes")))


def late_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that reached the collector more than two hours after they were written."""
    return late_arrivals(_posts(spark, tables_dir))


def unmatched_keys(silver: DataFrame, dimension: DataFrame) -> DataFrame:
    """Post keys with no equal key in the sales dimension (exact comparison)."""
    return (silver.where(F.col("chave").isNotNull())
            .join(dimension.select("chave").distinct(), "chave", "left_anti")
            .groupBy("chave")
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                 F.count_distinct("id").cast("bigint").alias("ids")))


def post_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver post keys that match no brand-line key of the sales dimension."""
    silver = silver_posts_from_hits(_hits(spark, tables_dir))
    dimension = landed_dimension(input_table(spark, tables_dir, "landed_sales"))
    return unmatched_keys(silver, dimension)


def _author_links(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """Distinct (name, link): an author name with a handle or a post id seen beside it."""
    by_handle = posts.select(F.col("user.name").alias("name"), F.concat(F.lit("h:"), "user.screen_name").alias("link"))
    by_post = posts.select(F.col("user.name").alias("name"), F.concat(F.lit("p:"), "id").alias("link"))
    by_hit = hits.select(F.col("usuario").alias("name"), F.concat(F.lit("p:"), "id").alias("link"))
    return by_handle.unionByName(by_post).unionByName(by_hit).where("name IS NOT NULL").distinct()


def shared_links(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """(src, dst): names that share a handle or a post id, each with the smallest name there.

    Nearly all links belong to one name; those go before the names are joined, so the pairs
    follow renames and not posts.
    """
    links = _author_links(posts, hits)
    shared = (links.groupBy("link").agg(F.min("name").alias("dst"), F.max("name").alias("_last"))
              .where("dst != _last").select("link", "dst"))
    return links.join(shared, "link").where("name != dst").select(F.col("name").alias("src"), "dst").distinct()


def author_groups(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """Author names linked by a shared handle or a shared post id, grouped transitively."""
    names = (posts.select(F.col("user.name").alias("node")).unionByName(hits.select(F.col("usuario").alias("node")))
             .where("node IS NOT NULL").distinct())
    groups = connected_components(names, shared_links(posts, hits)).select(
        F.col("node").alias("usuario"), F.col("component").alias("group_name"))
    sizes = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_name").select("usuario", "group_name", "group_size")


def user_rename_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names that belong to one account, with the group's smallest name and size."""
    return author_groups(_posts(spark, tables_dir), _hits(spark, tables_dir))


def distinct_authors_per_line(hits: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and estimated distinct authors per product line (HyperLogLog++ sketch)."""
    return (hits.groupBy(strip_spaces(F.col("linha")).alias("linha"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct("usuario", relative_error).cast("double").alias("authors")))


def approx_authors_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct authors found talking about each product line."""
    return distinct_authors_per_line(_hits(spark, tables_dir))


def top_terms(posts: DataFrame, n: int = 50, lang: str = "pt", min_length: int = 3) -> DataFrame:
    """The `n` words held by most posts of a language, counted once per post.

    Counting is a word-count aggregate (map-side combined), and only the top `n` rows
    reach the driver-side take-ordered step.
    """
    latest = latest_copies(posts).where((F.col("lang") == lang) & F.col("text").isNotNull())
    words = F.array_distinct(F.filter(tokens(F.col("text")), lambda w: F.length(w) >= min_length))
    counts = (latest.select(F.explode(words).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("posts")))
    return counts.orderBy(F.col("posts").desc(), F.col("token").asc()).limit(n)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 words most used in Portuguese posts, with their post counts."""
    return top_terms(_posts(spark, tables_dir))


def seeded_sample(silver: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to `k` distinct ids per key, uniformly at random for a given seed.

    Each (seed, key, id) gets a hash; the `k` smallest hashes per key are the sample, which
    is uniform without replacement and repeatable. The group limit runs before the shuffle.
    """
    per_id = (silver.where(F.col("chave").isNotNull() & F.col("msg").isNotNull())
              .groupBy("chave", "id").agg(F.min("msg").alias("msg")))
    draw = F.xxhash64(F.lit(seed), F.col("chave"), F.col("id"))
    return top_k_per_group(per_id.withColumn("_draw", draw), ["chave"],
                           [F.col("_draw").asc(), F.col("id").asc()], k).drop("_draw")


def sample_posts_by_key(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to `k` silver posts per brand-line key."""
    return seeded_sample(silver_posts_from_hits(_hits(spark, tables_dir)), k, seed)


def read_post_records(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Raw post records landed as files (JSON lines by default), read with the declared schema."""
    return spark.read.schema(schemas.POSTS).format(fmt).load(path)
