"""Scalar column functions for typing, cleaning and dating feed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrledger.schema import CLOSED_FLAG, NULL_TOKENS

# Whole-text pattern of an integer: optional sign, then digits.
_INT_TEXT = r"^[+-]?[0-9]+$"
# A bare calendar date, and an ISO-8601 date-time with optional fraction and offset.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
# The identity feed's two date layouts.
_IDENTITY_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_IDENTITY_DAY_TEXT = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"
# ASCII whitespace: space, tab, line feed, carriage return, form feed, vertical tab.
_ASCII_WHITESPACE = r"[ \t\n\r\f\x0B]+"
# A maximal run of exactly eight digits, read as yyyyMMdd.
_EIGHT_DIGITS = r"(?<![0-9])([0-9]{8})(?![0-9])"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int32(col: Column | str) -> Column:
    """Text, trimmed of spaces, as a 32-bit integer; null unless it is a sign and digits in range."""
    t = F.trim(_c(col).cast("string"))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_feed_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd`` as midnight, or an ISO date-time converted to UTC; any other text is null."""
    t = _c(col).cast("string")
    ok = t.rlike(_DATE_TEXT) | t.rlike(_ISO_DATETIME_TEXT)
    return F.when(ok, F.try_to_timestamp(t))


def parse_identity_date(col: Column | str) -> Column:
    """Identity date text: ``yyyy-MM-dd HH:mm:ss`` or ``dd-MMM-yyyy`` in any letter case; else null."""
    t = F.trim(_c(col))
    # Month abbreviations parse in their usual capitalisation, e.g. "Mar".
    day_text = F.concat(
        F.substring(t, 1, 3), F.upper(F.substring(t, 4, 1)), F.lower(F.substring(t, 5, 2)), F.substring(t, 7, 5)
    )
    return (
        F.when(t.rlike(_IDENTITY_DATETIME_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(t.rlike(_IDENTITY_DAY_TEXT), F.try_to_timestamp(day_text, F.lit("dd-MMM-yyyy")))
    )


def is_null_token(col: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """True when the text, upper-cased and untrimmed, is one of the null tokens."""
    return F.upper(_c(col)).isin(*tokens)


def null_tokens_to_null(col: Column | str, tokens: list[str] = NULL_TOKENS) -> Column:
    """Replace a null token (``NULL`` in any case) by a real null; other text is kept exactly."""
    c = _c(col)
    return F.when(is_null_token(c, tokens), F.lit(None).cast("string")).otherwise(c)


def usable(col: Column | str, dtype: str = "string", tokens: list[str] = NULL_TOKENS) -> Column:
    """A value that counts as sent: not null and, for text, not a null token."""
    c = _c(col)
    if dtype == "string":
        return c.isNotNull() & ~F.coalesce(is_null_token(c, tokens), F.lit(False))
    return c.isNotNull()


def compact_whitespace(col: Column | str) -> Column:
    """Remove every ASCII whitespace character, interior ones included."""
    return F.regexp_replace(_c(col), _ASCII_WHITESPACE, "")


def name_day(col: Column | str) -> Column:
    """The first eight-digit run of a file name read as yyyyMMdd; null if absent or not a date."""
    digits = F.regexp_extract(_c(col), _EIGHT_DIGITS, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def utc_time(ts: dt.datetime) -> Column:
    """A literal of a UTC wall-clock time; a plain ``lit`` would read it in the Python process's own time zone."""
    return F.lit(ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc))


def previous_midnight(ts: Column | str) -> Column:
    """Midnight at the start of the day before ``ts``."""
    return F.date_sub(F.to_date(_c(ts)), 1).cast("timestamp")


def is_active_flag(col: Column | str = "active_ind") -> Column:
    """A version is active when its flag is set and is not the closed flag."""
    c = _c(col)
    return F.coalesce(c != F.lit(CLOSED_FLAG), F.lit(False))


def age_rank_desc(col: Column | str, kind: str = "timestamp", nulls_first: bool = False) -> Column:
    """An ascending sort key that orders ``col`` descending, for min_by-style picks.

    ``nulls_first`` puts nulls ahead of every value; otherwise they sort last.
    """
    c = _c(col)
    if kind == "timestamp":
        v = -F.unix_micros(c)
    elif kind == "date":
        v = -F.unix_date(c).cast("long")
    else:
        v = -c.cast("long")
    return F.coalesce(v, F.lit(_LONG_MIN if nulls_first else _LONG_MAX))
