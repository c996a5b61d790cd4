"""Scalar column expressions shared by the models.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Characters after which title case starts a new word (besides whitespace).
WORD_START_PUNCTUATION = "!?@\"^#$&~_,.:;+-*%/|\\[](){}<>="


def as_of_date(value: str | dt.date) -> Column:
    """A date literal for the reporting date that replaces the wall clock."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def drop_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def title_case(s: Column | str) -> Column:
    """Upper-case a letter at the start or after whitespace or word punctuation.

    Every other letter is lower-cased; an apostrophe does not start a word, so
    ``mARY-jane o'neil`` becomes ``Mary-Jane O'neil``.
    """
    s = F.col(s) if isinstance(s, str) else s
    chars = F.split(s, "", -1)
    starts = F.array(*[F.lit(c) for c in WORD_START_PUNCTUATION])

    def fix(c: Column, i: Column) -> Column:
        prev = F.get(chars, i - 1)  # NULL before the first character
        new_word = (i == 0) | prev.rlike(r"(?U)^\s$") | F.array_contains(starts, prev)
        return F.when(new_word, F.upper(c)).otherwise(F.lower(c))

    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(F.length(s) == 0, F.lit("")).otherwise(F.array_join(F.transform(chars, fix), ""))
    )


def strip_whitespace(s: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, line breaks)."""
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def email_domain(email: Column | str) -> Column:
    """Text between the first and second '@'; '' without '@'; NULL for NULL."""
    email = F.col(email) if isinstance(email, str) else email
    return F.split_part(email, F.lit("@"), F.lit(2))


def rows_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair of columns is equal, NULL counting as equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def exact_ratio_round(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places) half up for whole num >= 0 and den > 0.

    Computed on longs as floor((2 * 10^p * num + den) / (2 * den)) / 10^p, so
    no intermediate rounding can move the last digit.
    """
    scale = 10**places
    num = num.cast("long")
    den = den.cast("long")
    return (F.floor((num * (2 * scale) + den) / (den * 2)) / F.lit(scale)).cast("double")
