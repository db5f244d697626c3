"""The dashboard's star query and the figures computed over it.

A slice is the sales versions current at one instant, joined to the date dimension (inner) and the
store dimension (left), filtered by date range, store and department lists and a holiday label.
Filters on the facts are plain column predicates so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_key
from tillroll.schemas import HOLIDAY_LABELS, MEASURES, SLICE_COLUMNS

#: Columns that a slice can be broken down by.
DIMENSIONS = ("sales_date", "isholiday", "store_type", "store_id", "dept_id")


def holiday_flag(label: str | None) -> bool | None:
    """The flag a holiday label selects, or None for every date (unknown labels included)."""
    return HOLIDAY_LABELS.get(label) if label is not None else None


def in_dates(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose ``column`` lies in ``start..end``, both ends included."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def in_ids(df: DataFrame, column: str, ids: Sequence[int] | DataFrame | None) -> DataFrame:
    """Rows whose ``column`` is in ``ids``; an empty or missing list means no filter."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(column)), column, "left_semi")
    ids = list(ids)
    return df.where(F.col(column).isin(ids)) if ids else df


def by_holiday(df: DataFrame, flag: bool | None) -> DataFrame:
    return df if flag is None else df.where(F.col("isholiday") == F.lit(flag))


def sales_slice(
    facts: DataFrame,
    date_dim: DataFrame,
    store_dim: DataFrame,
    start: dt.date,
    end: dt.date,
    stores: Sequence[int] = (),
    depts: Sequence[int] = (),
    holiday: str | None = None,
) -> DataFrame:
    """The 15-column dashboard slice over ``facts`` (versions current at the chosen instant).

    The date dimension has a proven size bound (``schemas.DATE_DIM_MAX_ROWS``), so it is
    broadcast; the store dimension grows with stores and is left to the planner.
    """
    f = facts.select("store_id", "dept_id", "date_id", *MEASURES)
    f = f.where(F.col("date_id").between(date_key(F.lit(start)), date_key(F.lit(end))))
    f = in_ids(in_ids(f, "store_id", stores), "dept_id", depts)
    d = by_holiday(in_dates(date_dim, "date", start, end), holiday_flag(holiday))
    d = d.select("date_id", F.col("date").alias("sales_date"), "isholiday")
    s = store_dim.select("store_id", "dept_id", "store_type")
    out = f.join(F.broadcast(d), "date_id").join(s, ["store_id", "dept_id"], "left")
    return out.select(*SLICE_COLUMNS)


def total_of(c: str = "store_weekly_sales"):
    """Sum of the non-null values as ``decimal(38,2)``; 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def mean_of(total, count):
    """``total / count`` as a double, NULL when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count)


def slice_breakdown(
    slice_df: DataFrame, dimensions: Sequence[str] = ("store_type", "dept_id"),
    subtotals: bool = False,
) -> DataFrame:
    """The headline figures of every combination of the chosen columns' values in the slice.

    ``dimensions`` are any of :data:`DIMENSIONS`; NULL is a value like others. Figures: row count,
    total and mean sales, distinct stores and departments. Without dimensions there is one row for
    the whole slice, even an empty one.

    With ``subtotals`` there are also rows for the first columns alone, down to the grand total. A
    last column ``grouped_by`` then tells how many of the columns a row is grouped by; the others
    are NULL in it.

    Rows are first combined per store and department, so the distinct counts run over the small
    grouped set rather than the detail rows.
    """
    dims = list(dict.fromkeys(dimensions))
    unknown = [d for d in dims if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"cannot group by {', '.join(unknown)}; choose from {', '.join(DIMENSIONS)}")
    cells = slice_df.groupBy(*dict.fromkeys([*dims, "store_id", "dept_id"])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("store_weekly_sales").alias("total"),
        F.count("store_weekly_sales").alias("n"),
    )
    figures = [
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        total_of("total").alias("total_sales"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count_distinct("store_id").alias("store_count"),
        F.count_distinct("dept_id").alias("dept_count"),
    ]
    level = []
    if subtotals:
        level = ["grouped_by"]
        figures.append((F.lit(len(dims)) - F.bit_count(F.grouping_id()) if dims else F.lit(0))
                       .cast("bigint").alias("grouped_by"))
    groups = cells.rollup(*dims) if subtotals and dims else cells.groupBy(*dims)
    return groups.agg(*figures).select(
        *dims, "row_count", "total_sales",
        mean_of(F.col("total_sales"), F.col("n")).alias("avg_sales"),
        F.col("store_count").cast("bigint"), F.col("dept_count").cast("bigint"), *level,
    )


def sales_kpis(slice_df: DataFrame) -> DataFrame:
    """One row: row count, total and mean sales, distinct stores and departments."""
    return slice_breakdown(slice_df, ())


def sales_trend(slice_df: DataFrame) -> DataFrame:
    """Total sales per date present in the slice, ascending; weeks without rows are absent."""
    return (
        slice_df.groupBy("sales_date")
        .agg(total_of().alias("total_sales"))
        .orderBy("sales_date")
    )


def distinct_values(store_dim: DataFrame, column: str) -> DataFrame:
    return store_dim.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def date_bounds(date_dim: DataFrame) -> DataFrame:
    return date_dim.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def filter_options(date_dim: DataFrame, store_dim: DataFrame) -> dict[str, DataFrame]:
    """The selectable stores, departments and date range of the dashboard."""
    return {
        "stores": distinct_values(store_dim, "store_id"),
        "depts": distinct_values(store_dim, "dept_id"),
        "dates": date_bounds(date_dim),
    }


__all__ = [
    "DIMENSIONS", "MEASURES", "by_holiday", "date_bounds", "distinct_values", "filter_options", "holiday_flag",
    "in_dates", "in_ids", "mean_of", "sales_kpis", "sales_slice", "sales_trend", "slice_breakdown",
    "total_of",
]
