"""Scalar column expressions for typing landed text and building keys.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Typing never depends on the session's ANSI setting: numbers are parsed with ``try_cast`` and a
non-null text that does not parse raises explicitly, failing the job that evaluates it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import NULL_TOKENS

# Month/day/four-digit-year with one- or two-digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text itself, or NULL when it is one of the null tokens (compared exactly)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


#: How the error about a text that is not a number begins.
INVALID = "not a valid"


def _checked(text: Column, value: Column, what: str) -> Column:
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{INVALID} {what}: '"), text, F.lit("'"))),
    ).otherwise(value)


def try_fixed(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)`` like :func:`to_fixed`, but NULL if it does not fit."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_fixed(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half away from zero.

    NULL stays NULL; any other text that is not a number (or overflows) fails the job.
    """
    return _checked(_col(c), try_fixed(c, precision, scale), f"decimal({precision},{scale})")


def try_id(c: Column | str) -> Column:
    """Text to a ``bigint`` id like :func:`to_id`, but NULL if it is not a number."""
    # Nearly all ids are plain digits, which need no decimal.
    return F.coalesce(_col(c).try_cast("bigint"), _col(c).try_cast("decimal(38,0)").try_cast("bigint"))


def to_id(c: Column | str) -> Column:
    """Text to a ``bigint`` id through rounding to an integer (``'12.0'`` is 12, ``'1.5'`` is 2)."""
    return _checked(_col(c), try_id(c), "integer id")


def us_date(c: Column | str) -> Column:
    """Month/day/year text to a date; NULL for anything else, including impossible dates."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def strict_flag(c: Column | str) -> Column:
    """True only for the exact text ``TRUE``; never NULL."""
    return _col(c).eqNullSafe(F.lit("TRUE"))


def date_key(c: Column | str) -> Column:
    """Date to its ``yyyymmdd`` number, NULL for NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def key_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` number back to its date."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def business_key(*cols: Column | str) -> Column:
    """``a-b-c`` text key; NULL when any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def json_ids(c: Column | str) -> Column:
    """A JSON integer array as ``array<bigint>`` with repeats removed; NULL if it is not one."""
    ids = F.from_json(_col(c), "array<bigint>")
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
