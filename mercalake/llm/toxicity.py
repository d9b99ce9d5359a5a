"""Toxicity by logistic regression over hashed word n-grams and skip-grams, learnt by FTRL-proximal.

FTRL-proximal keeps a learning rate for each coordinate and an L1 penalty that leaves most weights
at zero, so the model that every task receives is a short list of positions and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercalake.llm.text import held_out, labelled_texts, text_table, word_bytes

BITS = 20  # of a feature's position
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd multipliers


def features(text: str | None) -> np.ndarray:
    """Positions of a text's words, word pairs, and pairs with one word skipped; repeats included."""
    words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, word_bytes(text))), ">u8").astype(np.uint64)
    pairs = words[:-1] * _PAIR + words[1:]
    skips = words[:-2] * _SKIP + words[2:]
    return (np.concatenate([words, pairs * _PAIR, skips * _PAIR]) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal state; a document's features count once each. Position 2**BITS is the constant."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    z: np.ndarray = field(default_factory=lambda: np.zeros(2**BITS + 1))
    n: np.ndarray = field(default_factory=lambda: np.zeros(2**BITS + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int, weight: float = 1.0) -> None:
        """One step on a document with the given distinct positions."""
        w = self.weights(at)
        gradient = weight * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label)
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


@dataclass
class ToxicityModel:
    """The weights that are not zero, by position, and the constant."""

    positions: np.ndarray
    values: np.ndarray
    constant: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        dense = np.zeros(2**BITS)
        dense[self.positions] = self.values
        sums = np.full(len(texts), self.constant)
        for row, text in enumerate(texts):
            at = features(text)
            sums[row] += dense[np.unique(at[dense[at] != 0])].sum()
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 4000, passes: int = 6) -> ToxicityModel:
    """Learn from about `rows` labelled documents of each class, none of them held out.

    The toxic ones, being fewer, weigh as much as the others. Without labels every text scores one half.
    """
    texts, _ = labelled_texts(docs, labels, "toxic", rows)
    toxic = sum(label for _, label in texts)
    balance = {1: max(1.0, (len(texts) - toxic) / max(1, toxic)), 0: 1.0}
    known = [(np.append(np.unique(features(text)), 2**BITS), label, balance[label]) for text, label in texts]
    model = Ftrl()
    order = np.random.default_rng(7)
    for _ in range(passes):
        for row in order.permutation(len(known)):
            model.learn(*known[row])
    weights = model.weights()
    positions = np.flatnonzero(weights[:-1])
    return ToxicityModel(positions, weights[positions], float(weights[-1]))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without features."""
    # At most 2**BITS weights, in practice some hundreds.
    shared = spark.sparkContext.broadcast((model.positions, model.values, model.constant))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7)."""
    docs = text_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, text_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
