"""Helpers the text operators share: input tables, words, and samples of labelled documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercalake.plans.inputs import input_table

# Rows and bytes per Arrow batch. Rows of some megabytes, such as stored indexes, come a few at a time.
BATCH_ROWS, BATCH_BYTES = "1000", "8m"

# Bytes of UTF-8 text to bytes of words: A-Z lower-cased, other ASCII but 0-9 and a-z to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table `name`, with Arrow batches bounded for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return input_table(spark, tables_dir, name)


def utf8(text: str | None) -> bytes:
    """The text's bytes; null is an empty text, lone surrogates become question marks."""
    return (text or "").encode("utf-8", "replace")


def word_bytes(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other non-ASCII characters, lower-cased in ASCII."""
    return utf8(text).translate(_WORD_BYTES).split()


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of the documents that no classifier may learn from; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str,
                   rows: int) -> tuple[list[tuple[str, int]], float]:
    """(text, label) of about `rows` documents of each class that may be learnt from, in id order,
    and the share of label 1 among all of them.

    The classes are thinned by a hash of the id, so what reaches the driver stays bounded at any
    corpus size and a rerun learns from the same texts. Documents without a text are left out.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min(label).alias("label")))
    sizes = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    thinned = F.lit(False)
    for value, size in sizes.items():
        per_mille = min(1_000_000, rows * 1_000_000 // size)
        thinned |= (F.col("label") == value) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < per_mille)
    chosen = usable.where(thinned)
    # About 2 * rows ids and labels, whatever the size of the tables.
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen), "doc_id").collect())
    found.sort(key=lambda row: (row["doc_id"], row["text"]))
    return [(row["text"], int(row["label"])) for row in found], sizes.get(1, 0) / max(1, sum(sizes.values()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
