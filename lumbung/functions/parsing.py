"""Typing of landed text: timestamps, strict dates, mixed birth dates and amounts.

Every parser returns NULL for text it cannot read instead of raising, so that
ANSI mode never aborts a load and the quality checks can count the rejects.
All of them are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# `yyyy-MM-dd HH:mm:ss` with an optional fraction of one to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Strict ISO date text.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

FALLBACK_DOB = _dt.date(1900, 1, 1)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column) -> Column:
    """Text `yyyy-MM-dd HH:mm:ss[.f{1,6}]` as TIMESTAMP_NTZ; anything else, or an impossible time, is NULL."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(col: str | Column) -> Column:
    """Strict `yyyy-MM-dd` text as DATE; other shapes and impossible dates are NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, m, d).try_cast("date")


def standardize_dob(col: str | Column, fallback: _dt.date | None = FALLBACK_DOB) -> Column:
    """Reads a birth date written in one of the shapes the source system produces.

    The shape is judged on the untrimmed text (d is an ASCII digit):
      dddd-dd-dd  -> yyyy-MM-dd
      dddd/dd/dd  -> yyyy/MM/dd
      dd/dd/dddd  -> dd/MM/yyyy
      dd-dd-dddd  -> MM-dd-yyyy when the middle field exceeds 12, else dd-MM-yyyy
    Any other shape, an impossible date or NULL gives `fallback`.
    """
    c = _c(col)
    s = F.substring
    parsed = (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), _iso(s(c, 1, 4), s(c, 6, 2), s(c, 9, 2)))
        .when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), _iso(s(c, 1, 4), s(c, 6, 2), s(c, 9, 2)))
        .when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), _iso(s(c, 7, 4), s(c, 4, 2), s(c, 1, 2)))
        .when(
            c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
            F.when(
                s(c, 4, 2).cast("int") > 12, _iso(s(c, 7, 4), s(c, 1, 2), s(c, 4, 2))
            ).otherwise(_iso(s(c, 7, 4), s(c, 4, 2), s(c, 1, 2))),
        )
    )
    if fallback is None:
        return parsed
    return F.coalesce(parsed, F.lit(fallback))


def parse_amount(col: str | Column) -> Column:
    """Whole-rupiah amount from text such as `365.000.000`.

    The text is trimmed of spaces, every `.` and `,` is deleted, and the rest is
    read as a whole number only if it is all ASCII digits; otherwise NULL. So a
    decimal tail is not a fraction (`1.250,50` is 125050), and signs, currency
    prefixes and junk give NULL.
    """
    digits = F.translate(F.trim(_c(col)), ".,", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
