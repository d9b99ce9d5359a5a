"""Text expressions: keys, line breaks, Unicode normalisation and word tokens."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
KEY_SEPARATOR = " - "


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation built in; this is the one vectorised helper.
    # Text that is already NFC (all ASCII text is) is passed through untouched.
    return pd.Series(
        [t if t is None or unicodedata.is_normalized("NFC", t) else unicodedata.normalize("NFC", t)
         for t in texts],
        dtype=object,
    )


def nfc(col: Column) -> Column:
    """Text in Unicode normalisation form C (composed accents)."""
    return _nfc(col)


def normalized(col: Column) -> Column:
    """NFC, then lower case: the form in which words are compared."""
    return F.lower(nfc(col))


def tokens(col: Column, already_normalized: bool = False) -> Column:
    """Words of a text: maximal runs of letters and digits of its normalised form.

    Null text gives a null array. Compute once per row and reuse the column: the
    normalisation runs in a Python worker.
    """
    text = col if already_normalized else normalized(col)
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


@F.pandas_udf(T.StringType())
def _nfd(texts: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or t.isascii() else unicodedata.normalize("NFD", t) for t in texts], dtype=object)


def folded_tokens(col: Column) -> Column:
    """Words of a text in lower case and without accents; null text gives a null array."""
    return F.regexp_extract_all(F.regexp_replace(_nfd(F.lower(col)), r"\p{M}+", ""), F.lit(TOKEN_PATTERN), 0)


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(col)


def composite_key(brand: Column, line: Column) -> Column:
    """`brand - line`; null when either side is null."""
    return F.concat(brand, F.lit(KEY_SEPARATOR), line)


def flatten_newlines(col: Column) -> Column:
    """Each CR and each LF becomes one space, so CRLF gives two spaces."""
    return F.regexp_replace(col, r"[\r\n]", " ")


def search_phrase(brand: Column, line: Column) -> Column:
    """The text searched for a key: brand, one space, line."""
    return F.concat(brand, F.lit(" "), line)


def landing_name(name: Column) -> Column:
    """Landed text-file name of a workbook: spaces become `_`, then `.txt` is appended."""
    return F.concat(F.translate(name, " ", "_"), F.lit(".txt"))
