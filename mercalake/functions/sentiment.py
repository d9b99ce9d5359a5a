"""Lexicon sentiment rule as column expressions.

A lexicon entry is (language, term, flags) with flag bits POSITIVE, NEGATIVE and NEGATOR;
a term listed with several polarities carries several bits.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

POSITIVE, NEGATIVE, NEGATOR = 1, 2, 4
FLAG_OF_POLARITY = {"positive": POSITIVE, "negative": NEGATIVE, "negator": NEGATOR}
LABELS = ("positive", "negative", "mixed", "neutral")


def _has(bits: Column, flag: int) -> Column:
    return bits.bitwiseAND(F.lit(flag)) != 0


def word_polarity(flags: Column) -> tuple[Column, Column]:
    """(positive, negative) as 0 or 1 for one word; NEGATOR in its flags means that one stands before it."""
    reversed_, positive, negative = _has(flags, NEGATOR), _has(flags, POSITIVE), _has(flags, NEGATIVE)
    return (F.when(reversed_, negative).otherwise(positive).cast("int"),
            F.when(reversed_, positive).otherwise(negative).cast("int"))


def polarity_label(text: Column, positives: Column, negatives: Column) -> Column:
    """positive / negative when only that polarity counts, mixed for both, neutral for neither."""
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when((positives > 0) & (negatives > 0), "mixed")
            .when(positives > 0, "positive")
            .when(negatives > 0, "negative")
            .otherwise("neutral"))
