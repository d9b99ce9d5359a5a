"""The collector's post stream: deduplication, scoring, mention windows and author sessions.

Every job shares one front end: the stream keeps the first delivery of each post id (smallest
arrival, then greatest text, then greatest user name) in its state store and appends posts not
seen in an earlier micro-batch to the raw post table. Copies are thus recognised however late
they arrive, across restarts too, and no micro-batch reads posts landed before. The job-specific
step then works on the newly landed posts only, and writes to its own micro-batch partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercalake import schemas
from mercalake.functions import tokens
from mercalake.operators.keyword import match_keys
from mercalake.plans.sentiment import score_text
from mercalake.schemas import struct
from mercalake.streaming.micro_batch import BATCH_COLUMN, BatchTable, run_available
from mercalake.streaming.sales_stream import landed_stream

S, L, I, TS = schemas.S, schemas.L, schemas.I, schemas.TS

RAW_POSTS = struct(("id", L), ("usuario", S), ("mensagem", S), ("data", TS), ("lang", S),
                   ("received_at", TS), ("screen_name", S))
SCORED_POSTS = struct(("id", L), ("created_at", TS), ("lang", S), ("label", S),
                      ("positives", I), ("negatives", I))
LINE_HOURS = struct(("str_linha", S), ("window_start", TS), ("window_end", TS),
                    ("posts", L), ("late_dropped", L))
BRAND_SLOTS = struct(("str_marca", S), ("slot", TS), ("screen_name", S), ("posts", L))
SESSIONS = struct(("screen_name", S), ("session_start", TS), ("session_last", TS), ("posts", L))

LATE_BOUND = "INTERVAL 2 HOURS"
SESSION_GAP = "INTERVAL 30 MINUTES"


def first_seen(stream: DataFrame) -> DataFrame:
    """The first delivery of each post id, in the micro-batch that brings the id for the first time.

    To be run in update mode: state is kept by id and never expires, and only the state of ids that a
    micro-batch holds is looked up. Copies combine before the shuffle. An id is new as long as all its
    deliveries came in one micro-batch, which Spark stamps with one time, the same when it is replayed.
    """
    order = F.struct((-F.unix_micros("received_at")).alias("early"), F.col("text"), F.col("user.name").alias("usuario"),
                     F.col("created_at"), F.col("lang"), F.col("user.screen_name").alias("screen_name"), F.col("received_at"))
    return (stream.withColumn("_taken", F.current_timestamp()).groupBy("id")
            .agg(F.max(order).alias("_first"), F.min("_taken").alias("_since"), F.max("_taken").alias("_last"))
            .where(F.col("_since") == F.col("_last"))
            .select("id", "_first.usuario", F.col("_first.text").alias("mensagem"), F.col("_first.created_at").alias("data"),
                    "_first.lang", "_first.received_at", "_first.screen_name"))


def run_post_stream(spark: SparkSession, source_dir: str, workspace: str,
                    process: Callable[[DataFrame, int], None] | None = None,
                    fmt: str = "parquet", name: str = "posts") -> BatchTable:
    """Consume every post file not yet processed; returns the raw (deduplicated) post table."""
    raw = BatchTable(spark, f"{workspace}/raw_posts", RAW_POSTS)

    def handle(new: DataFrame, batch_id: int) -> None:
        if raw.committed(batch_id):
            new.write.format("noop").mode("overwrite").save()  # a replay must still bring the state up to date
        raw.write(new, batch_id)
        if process is not None:
            process(raw.read_batch(batch_id), batch_id)

    stream = first_seen(landed_stream(spark, source_dir, schemas.POSTS, fmt))
    run_available(stream, handle, f"{workspace}/checkpoints/{name}", mode="update")
    return raw


def deduplicated_posts(raw: BatchTable) -> DataFrame:
    """The raw post table as the flat post record: each id once."""
    return raw.read().select("id", "usuario", "mensagem", "data", "lang", "received_at")


# ---------------------------------------------------------------- scoring


def scoring_step(scored: BatchTable, lexicon: DataFrame):
    def process(new: DataFrame, batch_id: int) -> None:
        labelled = score_text(new, "mensagem", F.col("lang"), lexicon)
        scored.write(labelled.select("id", F.col("data").alias("created_at"), "lang", "label",
                                     "positives", "negatives"), batch_id)
    return process


# ---------------------------------------------------------------- mention windows


def _mentions(new: DataFrame, names: DataFrame, name_col: str) -> DataFrame:
    """(name, post) pairs where the post's tokens hold every token of the name."""
    docs = new.withColumn("_words", tokens(F.col("mensagem")))
    keys = names.select(name_col, tokens(F.col(name_col)).alias("_kw"))
    return match_keys(docs, "_words", keys, [name_col], "_kw").drop("_words")


def hourly_line_step(counts: BatchTable, lines: DataFrame):
    """Per line and UTC hour: posts on time (arrived at most 2 hours after the hour ends)
    and posts dropped as late."""
    def process(new: DataFrame, batch_id: int) -> None:
        hit = _mentions(new, lines, "str_linha")
        start = F.date_trunc("hour", F.col("data"))
        end = start + F.expr("INTERVAL 1 HOUR")
        late = F.col("received_at") > end + F.expr(LATE_BOUND)
        partial = (hit.groupBy("str_linha", start.alias("window_start"), end.alias("window_end"))
                   .agg(F.count(F.when(~late, 1)).cast("bigint").alias("posts"),
                        F.count(F.when(late, 1)).cast("bigint").alias("late_dropped")))
        counts.write(partial, batch_id)
    return process


def hourly_line_totals(counts: BatchTable) -> DataFrame:
    return (counts.read().groupBy("str_linha", "window_start", "window_end")
            .agg(F.sum("posts").cast("bigint").alias("posts"),
                 F.sum("late_dropped").cast("bigint").alias("late_dropped"))
            .where(F.col("posts") > 0))


def sliding_brand_step(partials: BatchTable, brands: DataFrame, slide: str = "6 hours"):
    """Per brand, author and time slot as long as one slide of the window: the posts of this micro-batch."""
    def process(new: DataFrame, batch_id: int) -> None:
        hit = _mentions(new, brands, "str_marca")
        slotted = hit.withColumn("slot", F.window("data", slide)["start"])
        partial = (slotted.groupBy("str_marca", "slot", "screen_name")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("posts")))
        partials.write(partial, batch_id)
    return process


def sliding_brand_totals(partials: BatchTable, length: str = "24 hours", slide: str = "6 hours") -> DataFrame:
    """Posts and distinct authors per brand and window; `length` must be a multiple of `slide`.

    An author counts in a window once, with the slot that has none of the author's slots before it there.
    So no task has to keep the authors of every window.
    """
    of_author = Window.partitionBy("str_marca", "screen_name").orderBy("slot")
    slots = partials.read().withColumn("_before", F.lag("slot").over(of_author)).withColumn("_w", F.window("slot", length, slide))
    first = F.col("_before").isNull() | (F.col("_before") < F.col("_w.start"))
    return (slots.groupBy("str_marca", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
            .agg(F.sum("posts").cast("bigint").alias("posts"), F.count(F.when(first, F.col("screen_name"))).cast("bigint").alias("authors")))


# ---------------------------------------------------------------- sessions


def merge_sessions(intervals: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Merge (screen_name, session_start, session_last, posts) intervals into sessions.

    A row opens a new session when it starts more than `gap` after the latest end seen so
    far for its author; otherwise it joins the current one.
    """
    ordered = Window.partitionBy("screen_name").orderBy("session_start", "session_last")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("session_last").over(before)
    opens = latest_end.isNull() | (F.col("session_start") > latest_end + F.expr(gap))
    numbered = intervals.withColumn("_open", opens.cast("int")).withColumn(
        "_session", F.sum("_open").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("screen_name", "_session")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_last").alias("session_last"),
                 F.sum("posts").cast("bigint").alias("posts"))
            .drop("_session"))


def _current_sessions(sessions: BatchTable, before: int | None = None) -> DataFrame:
    # Each micro-batch rewrites the sessions of the authors it touched; the newest wins.
    rows = sessions.read(before=before, with_batch=True)
    newest = rows.groupBy("screen_name").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return rows.join(newest, ["screen_name", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def session_step(sessions: BatchTable):
    """Merge the new posts of each author into that author's sessions so far."""
    def process(new: DataFrame, batch_id: int) -> None:
        authored = new.where(F.col("screen_name").isNotNull()).select(
            "screen_name", F.col("data").alias("session_start"), F.col("data").alias("session_last"),
            F.lit(1).cast("bigint").alias("posts"))
        touched = authored.select("screen_name").distinct()
        prior = _current_sessions(sessions, before=batch_id).join(touched, "screen_name", "left_semi")
        sessions.write(merge_sessions(prior.unionByName(authored)), batch_id)
    return process


def session_rows(sessions: BatchTable, gap: str = SESSION_GAP) -> DataFrame:
    return _current_sessions(sessions).select(
        "screen_name", "session_start", (F.col("session_last") + F.expr(gap)).alias("session_end"),
        "posts")


# ---------------------------------------------------------------- jobs


def dedup_posts(spark: SparkSession, source_dir: str, workspace: str, fmt: str = "parquet") -> DataFrame:
    """Land the post stream into the raw post table, each id once; returns the table."""
    return deduplicated_posts(run_post_stream(spark, source_dir, workspace, fmt=fmt, name="dedup"))


def score_post_stream(spark: SparkSession, source_dir: str, workspace: str,
                      lexicon: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Score each new post once with the lexicon rule; returns the scored-post table."""
    scored = BatchTable(spark, f"{workspace}/scored_posts", SCORED_POSTS)
    run_post_stream(spark, source_dir, workspace, scoring_step(scored, lexicon), fmt, "scoring")
    return scored.read()


def line_mentions_hourly(spark: SparkSession, source_dir: str, workspace: str, lines: DataFrame,
                         fmt: str = "parquet") -> DataFrame:
    """Posts per product line and hour, late posts (beyond 2 hours after the hour) counted apart."""
    counts = BatchTable(spark, f"{workspace}/line_hours", LINE_HOURS)
    run_post_stream(spark, source_dir, workspace, hourly_line_step(counts, lines), fmt, "line-hours")
    return hourly_line_totals(counts)


def brand_mentions_sliding(spark: SparkSession, source_dir: str, workspace: str, brands: DataFrame,
                           fmt: str = "parquet") -> DataFrame:
    """Brand mentions and distinct authors over 24-hour windows sliding every 6 hours."""
    partials = BatchTable(spark, f"{workspace}/brand_slots", BRAND_SLOTS)
    run_post_stream(spark, source_dir, workspace, sliding_brand_step(partials, brands), fmt,
                    "brand-windows")
    return sliding_brand_totals(partials)


def posting_sessions(spark: SparkSession, source_dir: str, workspace: str,
                     fmt: str = "parquet") -> DataFrame:
    """Sessions of each author, closed by 30 minutes without a post."""
    sessions = BatchTable(spark, f"{workspace}/sessions", SESSIONS)
    run_post_stream(spark, source_dir, workspace, session_step(sessions), fmt, "sessions")
    return session_rows(sessions)
