"""Batch inference with a caller's model: text and language in, result documents and an error out.

The model is built once per partition by a factory the caller passes, then applied to
Arrow batches of rows inside `mapInPandas`. A failure on one row becomes that row's
error; the row gets no documents and the others are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, types as T

# What a scorer returns per text: a label, or raises.
Scorer = Callable[[str, str | None], str]

DOCUMENTS = T.ArrayType(T.StructType([T.StructField("sentiment", T.StringType())]))


def _apply(batches: Iterator[pd.DataFrame], factory: Callable[[], Scorer], text_col: str,
           lang_col: str) -> Iterator[pd.DataFrame]:
    scorer = factory()
    for batch in batches:
        documents, errors = [], []
        for text, lang in zip(batch[text_col], batch[lang_col]):
            try:
                label = scorer(text, lang)
                documents.append([{"sentiment": label}])
                errors.append(None)
            except Exception as error:  # the row's failure is reported, not raised
                documents.append(None)
                errors.append(f"{type(error).__name__}: {error}")
        yield batch.assign(response=documents, error=errors)


def score_batches(df: DataFrame, text_col: str, lang_col: str,
                  factory: Callable[[], Scorer], keep: Sequence[str] | None = None) -> DataFrame:
    """Add `response` (array of documents with a `sentiment` field) and `error` columns.

    Only `keep` (default: every column) and the two input columns travel to Python, so
    select narrowly before calling. `factory` runs once per partition on the executors.
    """
    keep = list(keep if keep is not None else df.columns)
    columns = list(dict.fromkeys(keep + [text_col, lang_col]))
    narrow = df.select(*columns)
    schema = T.StructType(narrow.schema.fields + [T.StructField("response", DOCUMENTS),
                                                 T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _apply(batches, factory, text_col, lang_col)

    return narrow.mapInPandas(run, schema)
