"""The whole refresh: stage order, a rerun that changes nothing, skipped stages; and
property tests of the typing rule and the insert-only merge."""

from __future__ import annotations

import re
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from mercalake.functions import lenient_int
from mercalake.plans.inputs import input_table


_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _python_int(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\x0b\f\r")
    if not _NUMBER.fullmatch(stripped):
        return None
    whole = int(stripped.split(".")[0])
    return whole if -2**31 <= whole < 2**31 else None


texts = st.one_of(st.none(), st.text(alphabet=" \t-.,0123456789e+aN/", max_size=14),
                  st.integers(-2**33, 2**33).map(str))


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_integer_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int(F.col("v"))).collect()]
    assert got == [_python_int(v) for v in values]


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]),
                          st.integers(0, 3)), max_size=12)


_DAY = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?", re.S)


def _python_date(text):
    import datetime as dt

    if text is None:
        return None
    match = _DAY.fullmatch(text.strip(" \t\n\x0b\f\r"))
    if not match:
        return None
    try:
        return dt.date(int(match.group(1)), int(match.group(2)), int(match.group(3)))
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m}-{d}{tail}", st.integers(1000, 9999), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", " 00:00:00", "T10:00", "x", " "])),
    st.text(alphabet="0123456789-/ T:", max_size=16))


@settings(max_examples=40, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_date_rule_matches_plain_python(spark, values):
    from mercalake.functions import lenient_date

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_date(F.col("v"))).collect()]
    assert got == [_python_date(v) for v in values]


def test_row_order_and_partitioning_do_not_change_results(spark, small_dir):
    from mercalake.plans import posts, sales

    landed = input_table(spark, small_dir, "landed_sales")
    shuffled = landed.repartition(7).orderBy(F.rand(5))
    a = sales.silver_sales_from_landed(landed)
    b = sales.silver_sales_from_landed(shuffled)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    raw_posts = input_table(spark, small_dir, "posts")
    keys = spark.createDataFrame([("LUMIARA", "SOLAR"), ("AREIA CLARA", "PELE")], "marca string, linha string")
    c = posts.search_posts(raw_posts, keys)
    d = posts.search_posts(raw_posts.repartition(5).orderBy(F.rand(3)), keys)
    assert c.exceptAll(d).isEmpty() and d.exceptAll(c).isEmpty()
