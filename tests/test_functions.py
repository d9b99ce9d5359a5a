"""Typing and text expressions on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercalake.functions import (composite_key, flatten_newlines, landing_name, lenient_date,
                                 lenient_int, strip_spaces, timestamp_text, tokens)

INTS = [
    ("12", 12), (" 12 ", 12), ("\t7\t", 7), ("12.0", 12), ("12.7", 12), ("-2", -2), ("-2.9", -2),
    ("007", 7), ("12,5", None), ("1e3", None), ("N/A", None), ("", None), ("-", None), ("abc", None),
    ("+5", None), ("12.", None), (".5", None), ("99999999999", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), (None, None),
]

DATES = [
    ("2019-12-01", dt.date(2019, 12, 1)), ("2019-1-5", dt.date(2019, 1, 5)),
    ("2019-12-03 00:00:00", dt.date(2019, 12, 3)), ("2019-12-03T10:00", dt.date(2019, 12, 3)),
    (" 2019-12-03 ", dt.date(2019, 12, 3)), ("31/12/2019", None), ("2019-02-30", None),
    ("sem data", None), ("43830", None), ("", None), ("2019-12-031", None), ("9999-12-31", dt.date(9999, 12, 31)),
    ("2019/12/01", None), (None, None),
]


def _column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    got = _column(spark, [v for v, _ in INTS], lenient_int)
    assert got == [want for _, want in INTS]


def test_lenient_date(spark):
    got = _column(spark, [v for v, _ in DATES], lenient_date)
    assert got == [want for _, want in DATES]


def test_strip_spaces_keeps_tabs(spark):
    assert _column(spark, ["  ALFA  ", "ALFA\t", " \tB "], strip_spaces) == ["ALFA", "ALFA\t", "\tB"]


def test_flatten_newlines_crlf_gives_two_spaces(spark):
    assert _column(spark, ["a\r\nb", "a\nb", "a\rb", None], flatten_newlines) == ["a  b", "a b", "a b", None]


def test_composite_key_is_null_when_a_side_is_null(spark):
    df = spark.createDataFrame([("BETA", "CABELOS"), (None, "CABELOS"), ("ALFA", None)], "b string, l string")
    got = [r[0] for r in df.select(composite_key(F.col("b"), F.col("l"))).collect()]
    assert got == ["BETA - CABELOS", None, None]


def test_landing_name(spark):
    got = _column(spark, ["Base 2019 Lote 000 00012.xlsx", "Base  v2.XLSX"], landing_name)
    assert got == ["Base_2019_Lote_000_00012.xlsx.txt", "Base__v2.XLSX.txt"]


def test_tokens_ignore_case_and_unicode_form(spark):
    # Decomposed accents (e + combining acute) normalise to the composed form.
    texts = ["Péssimo PRODUTO!", "Péssimo produto", "#Lumiara, ÓLEOS x2", None]
    got = _column(spark, texts, tokens)
    assert got[0] == ["péssimo", "produto"]
    assert got[1] == ["péssimo", "produto"]
    assert got[2] == ["lumiara", "óleos", "x2"]
    assert got[3] is None


def test_timestamp_text_has_six_fraction_digits(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 1, 13, 48, 54),)], "t timestamp")
    assert df.select(timestamp_text(F.col("t"))).first()[0] == "2022-06-01 13:48:54.000000"


@pytest.mark.parametrize("text,expected", [("2022-06-02 01:00:00", dt.date(2022, 6, 2))])
def test_dates_follow_utc(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(F.to_timestamp("t").alias("t"))
    assert df.select(F.to_date("t")).first()[0] == expected
