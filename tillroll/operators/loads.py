"""Typing of landed text rows into the raw stores, sales and features tables.

Only rows of files listed in the manifest under the matching kind count; each typed row carries
the ``batch_no`` of its file. Nothing is trimmed, de-duplicated or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import null_tokens, strict_flag, to_fixed, to_id, us_date


def _files_of(manifest: DataFrame, kind: str) -> DataFrame:
    return manifest.where(F.col("file_kind") == kind).select("extract_id", "batch_no")


def _landed(text: DataFrame, manifest: DataFrame, kind: str) -> DataFrame:
    # The manifest holds one row per landed file, so this join never multiplies rows.
    return text.join(_files_of(manifest, kind), "extract_id")


def _f(i: int):
    return null_tokens(F.col(f"f{i}"))


def type_stores(text: DataFrame, manifest: DataFrame) -> DataFrame:
    """Store file rows: ``store, type, size``."""
    return _landed(text, manifest, "stores").select(
        "batch_no",
        "extract_id",
        to_id(_f(1)).alias("store_id"),
        _f(2).alias("store_type"),
        to_id(_f(3)).alias("store_size"),
    )


def sales_fields() -> list[Column]:
    """The typed fields of a department file row: ``store, dept, date, weekly_sales, is_holiday``."""
    return [
        to_id(_f(1)).alias("store_id"),
        to_id(_f(2)).alias("dept_id"),
        us_date(_f(3)).alias("dt"),
        to_fixed(_f(4), 18, 2).alias("weekly_sales"),
        strict_flag(_f(5)).alias("isholiday"),
    ]


def type_sales(text: DataFrame, manifest: DataFrame) -> DataFrame:
    """Department file rows with the batch of their file."""
    return _landed(text, manifest, "department").select("batch_no", "extract_id", *sales_fields())


def type_features(text: DataFrame, manifest: DataFrame) -> DataFrame:
    """Features file rows: ``store, date, temperature, fuel_price, markdown1..5, cpi,
    unemployment, is_holiday``."""
    return _landed(text, manifest, "fact").select(
        "batch_no",
        "extract_id",
        to_id(_f(1)).alias("store_id"),
        us_date(_f(2)).alias("dt"),
        to_fixed(_f(3), 10, 2).alias("temperature"),
        to_fixed(_f(4), 10, 3).alias("fuel_price"),
        to_fixed(_f(5), 10, 2).alias("markdown1"),
        to_fixed(_f(6), 10, 2).alias("markdown2"),
        to_fixed(_f(7), 10, 2).alias("markdown3"),
        to_fixed(_f(8), 10, 2).alias("markdown4"),
        to_fixed(_f(9), 10, 2).alias("markdown5"),
        to_fixed(_f(10), 12, 6).alias("cpi"),
        to_fixed(_f(11), 10, 3).alias("unemployment"),
        strict_flag(_f(12)).alias("isholiday"),
    )
