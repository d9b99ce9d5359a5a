"""Text quality from compressed sizes: does a text compress better beside good or beside bad text?

Two Zstandard dictionaries are filled with labelled good and bad text. Every text is compressed in
pieces with each of them; the difference of the two sizes, relative to the text's length and to the
compressed sizes, goes through a logistic curve fitted on further labelled texts, so the score reads
as the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import held_out, labelled_texts, text_table, utf8

PIECE_BYTES = 1024         # short pieces lean on the dictionary, not on their own earlier text
DICTIONARY_BYTES = 112_640
LEVEL = 3


def _pieces(data: bytes) -> list[bytes]:
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts' pieces; with too few of them to train on, the pieces themselves."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the logistic curve over the size differences."""

    good: bytes
    bad: bytes
    curve: np.ndarray | None = None

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, then the size difference in percent of the text and of the compressed sizes."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        rows = np.zeros((len(texts), 3))
        rows[:, 0] = 1
        for row, text in zip(rows, texts):
            data = utf8(text)
            if data:
                sizes = [(len(good.compress(piece)), len(bad.compress(piece))) for piece in _pieces(data)]
                by_good, by_bad = map(sum, zip(*sizes))
                row[1:] = 100 * (by_bad - by_good) / np.array([len(data), by_bad + by_good])
        return rows

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.differences(texts) @ self.curve, -30, 30)))


def _logistic(rows: np.ndarray, labels: np.ndarray, share: float, ridge: float = 1e-5,
              steps: int = 25) -> np.ndarray:
    """Newton's method; `share` is that of label 1 among all labelled documents, not among these rows."""
    weights = np.where(labels == 1, share / labels.sum(), (1 - share) / (1 - labels).sum())
    curve = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (weights * (p - labels)) + ridge * curve
        bend = (rows * (weights * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(curve))
        curve -= np.linalg.solve(bend, slope)
    return curve


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> QualityModel:
    """Learn from about `rows` labelled documents of each class, none of them held out.

    Every other text of a class fills its dictionary, the rest fit the curve. Without labels of
    both classes every text scores one half.
    """
    known, share = labelled_texts(docs, labels, "quality", rows)
    good, bad = ([text for text, label in known if label == value] for value in (1, 0))
    model = QualityModel(*(_dictionary([utf8(text) for text in texts[::2]]) for texts in (good, bad)))
    rest = [(text, 1) for text in good[1::2]] + [(text, 0) for text in bad[1::2]]
    marks = np.array([label for _, label in rest])
    if len(set(marks.tolist())) < 2:
        model.curve = np.zeros(3)
    else:
        model.curve = _logistic(model.differences([text for text, _ in rest]), marks, share)
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a text is good; null and empty texts get the curve's value at no difference."""
    # Two dictionaries of at most DICTIONARY_BYTES.
    shared = spark.sparkContext.broadcast((model.good, model.bad, model.curve))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = QualityModel(*shared.value)
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5)."""
    docs = text_table(spark, tables_dir, "documents")
    model = fit_quality(docs, text_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
