"""Column expressions over the words of a text, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern in a text, in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def run_codes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` consecutive words, by first word."""
    if size == 1:
        return F.transform(words, lambda w: F.xxhash64(w))
    return F.when(
        F.size(words) >= size,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (size - 1)),
            lambda i: F.xxhash64(F.slice(words, i, size)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def covered(spans: Column) -> Column:
    """How many positions a sorted array of (begin, end) spans covers, each counted once."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        start,
        lambda seen, s: F.struct(
            (seen["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["begin"], seen["upto"])))
            .alias("total"),
            F.greatest(seen["upto"], s["end"]).alias("upto"),
        ),
        lambda seen: seen["total"],
    )
