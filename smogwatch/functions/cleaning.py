"""Cleaning of raw measurement text.

Readings arrive as text: numbers, numbers padded with blanks, decimal commas,
and instrument status words (``#DIV/0!``, ``cal``, ``Service``, ``No data``,
``Zero Air``, ``NaN``). Every parser here is null-safe and never raises, so
the jobs run with ANSI mode on and one bad cell cannot fail a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Rejects NaN, Infinity, decimal
# commas and Java's type suffixes such as "1d".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Characters a decimal number may hold. Text made only of these that also
# casts to a double is exactly a DECIMAL_PATTERN match; checking it with
# translate() avoids running a regex per cell.
DECIMAL_CHARS = "0123456789+-.eE"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Day-first date token as written in the exports.
DATE_TOKEN_PATTERN = r"(\d{2}/\d{2}/\d{4})"
DATE_FORMAT = "dd/MM/yyyy"
# Characters deleted from free-text comments before trimming.
COMMENT_STRIP_PATTERN = r"[')]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number_or_null(t: Column) -> Column:
    return F.when(F.translate(t, DECIMAL_CHARS, "") == F.lit(""), t.try_cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a decimal number; null for null."""
    t = F.trim(_col(c))
    return F.when(t.isNotNull(), _number_or_null(t).isNotNull())


def parse_decimal(c: Column | str) -> Column:
    """Space-trimmed text read as a double; anything else becomes null."""
    return _number_or_null(F.trim(_col(c)))


def is_bad_number(c: Column | str) -> Column:
    """True for text that is non-empty after trimming yet not a decimal number.

    Null and empty text are missing values, not bad ones, so they give false.
    """
    t = F.trim(_col(c))
    return F.coalesce((t != F.lit("")) & _number_or_null(t).isNull(), F.lit(False))


def parse_flag(c: Column | str) -> Column:
    """Approval flag: integer part of the trimmed text read as a number (``1.0`` gives 1)."""
    return parse_decimal(c).try_cast("int")


def parse_int(c: Column | str) -> Column:
    """Space-trimmed text read as a 32-bit integer, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def clean_comment(c: Column | str) -> Column:
    """Delete every ``'`` and ``)``, trim spaces, and turn null into ``""``."""
    return F.coalesce(F.trim(F.regexp_replace(_col(c), COMMENT_STRIP_PATTERN, "")), F.lit(""))


def date_token(c: Column | str) -> Column:
    """First ``dd/MM/yyyy`` token in the text, ``""`` if there is none."""
    return F.regexp_extract(_col(c), DATE_TOKEN_PATTERN, 1)


def parse_day_first_date(c: Column | str) -> Column:
    """Date from the first day-first token; null when missing or impossible (30/02)."""
    tok = date_token(c)
    return F.when(tok != "", F.try_to_date(tok, DATE_FORMAT))
