"""Date and store dimensions: per-batch attributes, upserted by key (SCD1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import key_date
from tillroll.operators.scd import scd1_upsert


def date_attributes(enriched: DataFrame) -> DataFrame:
    """One row per non-null ``date_id``: a holiday if **any** of its rows says so.

    Rows with a NULL store or department still count.
    """
    return (
        enriched.where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.bool_or(F.coalesce(F.col("isholiday"), F.lit(False))).alias("isholiday"))
        .select("date_id", key_date("date_id").alias("date"), "isholiday")
    )


def store_attributes(enriched: DataFrame) -> DataFrame:
    """One row per (store, department) with the greatest type and the greatest size.

    The two maxima are taken independently; text compares in binary order, case and spaces kept.
    """
    return (
        enriched.where(F.col("store_id").isNotNull() & F.col("dept_id").isNotNull())
        .select("store_id", "dept_id", "store_type", "store_size").distinct()
        .groupBy("store_id", "dept_id")
        .agg(F.max("store_type").alias("store_type"), F.max("store_size").alias("store_size"))
    )


def update_date_dim(prev: DataFrame | None, enriched: DataFrame, run_ts: Column) -> DataFrame:
    return scd1_upsert(prev, date_attributes(enriched), ["date_id"], ["date", "isholiday"], run_ts)


def update_store_dim(prev: DataFrame | None, enriched: DataFrame, run_ts: Column) -> DataFrame:
    return scd1_upsert(
        prev, store_attributes(enriched), ["store_id", "dept_id"], ["store_type", "store_size"],
        run_ts,
    )
