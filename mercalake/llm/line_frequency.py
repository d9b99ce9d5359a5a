"""Remove lines that recur across a host's documents, and reject documents with little else.

Menus, notices and footers are the lines that many documents of one host share. Lines are compared by
a hash of their normalised text; exact copies of a document count as one document, so a page that was
fetched often does not turn its own text into boilerplate. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import text_table
from mercalake.session import StoredTables

HOST_PERCENT = 1         # a line in this share of a host's documents, or more, is boilerplate,
MOST_DOCUMENTS = 5       # if it is in this many at least
LEAST_KEPT_PERCENT = 30  # of its words that a document must keep

_WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(_WORD)))


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case, white space or digits."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\s+", " "), r"\d+", "0")))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add to `doc_id`, `host` and `text` the counts that the base rules look at; null texts count zero.

    Arrays that later steps look into by position are columns of their own, computed once per text.
    """
    text = F.coalesce("text", F.lit(""))
    no_hashes = F.array().cast("array<bigint>")
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    # Three-word windows in the order of their hashes, so that equal ones are neighbours.
    ordered = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    same_as = lambda this, other: F.coalesce(F.get("ordered", other)["window"] == this["window"], F.lit(False))
    repeated = F.filter("ordered", lambda this, i: same_as(this, i + 1) | same_as(this, i - 1))
    covered = F.flatten(F.transform(repeated, lambda this: F.array(this["at"], this["at"] + 1, this["at"] + 2)))
    counted = (docs.withColumn("words", _words(text)).withColumn("lines", _lines(text))
               .withColumn("windows", F.when(F.size("words") >= 3, windows).otherwise(no_hashes))
               .withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)))
    count = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("ordered").isNull(), 0).otherwise(F.size(F.array_distinct(covered))),
    }
    return counted.select("doc_id", "host", "text", *(value.cast("bigint").alias(name) for name, value in count.items()))


def host_lines(docs: DataFrame) -> DataFrame:
    """(host, content, line, words): the words that each line gives each distinct text of a host.

    Each text also has one row whose line is null, so that counting lines counts the host's texts as well.
    """
    lines = F.concat(_lines(F.col("text")), F.array(F.lit(None).cast("string")))
    line = F.when(F.col("text").isNotNull(), _line_hash(F.col("text")))
    return (docs.select("host", F.xxhash64("text").alias("content"), F.explode(lines).alias("text"))
            .select("host", "content", line.alias("line"), F.size(_words(F.col("text"))).alias("words"))
            .groupBy("host", "content", "line").agg(F.sum("words").alias("words")))


def frequent_lines(lines: DataFrame, most_documents: int = MOST_DOCUMENTS,
                   host_percent: float = HOST_PERCENT) -> DataFrame:
    """(host, line, documents) for the lines in at least `host_percent` of a host's distinct texts.

    Lines in fewer than `most_documents` texts are left out, however small the host.
    """
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
    hosts = counts.where(F.col("line").isNull()).select("host", F.col("documents").alias("host_documents"))
    return (counts.where(F.col("line").isNotNull() & (F.col("documents") >= most_documents)).join(hosts, "host")
            .where(100 * F.col("documents") >= host_percent * F.col("host_documents"))
            .select("host", "line", "documents"))


def remaining_words(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """(host, content, kept_percent, removed): what is left of each text, and the hashes of lines to remove."""
    removed = F.col("documents").isNotNull()
    return (lines.where(F.col("line").isNotNull()).join(frequent, ["host", "line"], "left").groupBy("host", "content")
            .agg((100 * F.sum(F.when(removed, 0).otherwise(F.col("words"))) / F.sum("words")).alias("kept_percent"),
                 F.collect_list(F.when(removed, F.col("line"))).alias("removed")))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are listed; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n", -1),
                                 lambda line: ~F.array_contains(removed, _line_hash(line))), "\n")


def filter_lines(docs: DataFrame, most_documents: int = MOST_DOCUMENTS,
                 least_kept_percent: float = LEAST_KEPT_PERCENT, host_percent: float = HOST_PERCENT) -> DataFrame:
    """Measures of every row of `docs` (doc_id, host, text), its cleaned text, and two verdicts.

    `base_failed` is for texts of under 50 words and those that repeat more than half of their words;
    `kept` also asks that frequent lines leave `least_kept_percent` of the words. Documents without a
    host are those of one nameless host. Repeated rows stay; a null text has no words and fails.
    """
    docs = docs.withColumn("host", F.coalesce("host", F.lit("")))
    lines = StoredTables(docs.sparkSession, "lines").store(host_lines(docs))
    left = remaining_words(lines, frequent_lines(lines, most_documents, host_percent))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_measures(docs).withColumn("content", F.xxhash64("text")).join(left, ["host", "content"], "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.coalesce("kept_percent", F.lit(0.0)) >= least_kept_percent))
            .withColumn("clean_text", without_lines(F.col("text"), F.coalesce("removed", F.array().cast("array<bigint>")))))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of every document; its source stands for the host."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return filter_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "base_failed", "kept")
