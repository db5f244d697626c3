"""Telling rows whose key a large set may hold from rows whose key it surely doesn't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places that keys are hashed to. Up to about ten million keys nearly all others are told apart.
PLACES = 1 << 26


def _place(columns: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PLACES))


def mark_likely(rows: DataFrame, columns: list[str], keys: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add ``_likely``: false only if no row of ``keys`` has the values that ``columns`` have.

    Rows stay where they are. What is broadcast is a table of hashed keys with at most a million
    narrow rows, however many keys there are; with more keys it only marks more rows. Null values
    are values like others.
    """
    types = [rows.schema[c].dataType for c in columns]
    taken = (keys.select(_place([F.col(k).cast(t) for k, t in zip(key_columns, types)]).alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_row"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_bits")))
    likely = F.expr("coalesce(shiftrightunsigned(_bits, cast(_place & 63 as int)) & 1 = 1, false)")
    return (rows.withColumn("_place", _place([F.col(c) for c in columns]))
            .join(F.broadcast(taken), F.shiftright("_place", 6) == F.col("_row"), "left")
            .withColumn("_likely", likely).drop("_place", "_row", "_bits"))
