"""Lenient typing of spreadsheet text, and export conversions.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column, functions as F

# White space trimmed from both ends: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE = " \t\n\u000b\f\r"
# Optional minus, digits, then optionally a point and digits.
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# Year-month-day (4-digit year, 1-2 digit month and day), optionally followed by a space or T and anything.
_DATE_PREFIX = r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?$"


def strip_white(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, form feeds)."""
    return F.btrim(col, F.lit(_WHITE))


def lenient_int(col: Column) -> Column:
    """Text to a 32-bit integer: `' 12 '`, `'12.0'` and `'12.7'` give 12, `'-2'` gives -2.

    Anything else (`'N/A'`, `'1e3'`, `'12,5'`, empty) or a value outside 32 bits is null.
    """
    text = strip_white(col)
    return F.when(text.rlike(_DECIMAL_TEXT), F.substring_index(text, ".", 1).try_cast("int"))


def lenient_date(col: Column) -> Column:
    """Text to a date when it starts with an existing `yyyy-M-d` day; otherwise null.

    A time suffix (`'2019-12-03 00:00:00'`, `'2019-12-03T10:00'`) is ignored; `'31/12/2019'`,
    `'2019-02-30'`, words and spreadsheet serial numbers give null.
    """
    day = F.regexp_extract(strip_white(col), _DATE_PREFIX, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-M-d"))


def timestamp_text(col: Column) -> Column:
    """Timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS` text in the session time zone (UTC)."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def narrow_int(col: Column) -> Column:
    """64-bit total to a 32-bit integer; under ANSI mode an out-of-range value fails the job."""
    return col.cast("int")


def load_time(instant, zone: str | None = None) -> Column:
    """One load time for a whole run, as a literal; with `zone`, the wall-clock time there."""
    stamp = F.lit(instant).cast("timestamp")
    return F.from_utc_timestamp(stamp, zone) if zone else stamp
