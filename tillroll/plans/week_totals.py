"""Weekly totals of every store with all their past values.

Each batch changes the totals of a store week by the versions it opens and closes there. These
changes are stored per batch, so a new batch only reads its own versions. Added up over the batches
they give every past value of the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.context import open_warehouse
from tillroll.plans.warehouse import Warehouse, ts_literal
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.session import path_exists

STORE_WEEK = ["store_id", "date_id"]
FIGURES = ["row_count", "sales_count", "total_sales"]


def total_changes(versions: DataFrame) -> DataFrame:
    """By how much opened and closed versions change each store week's figures."""
    sign = F.when(F.col("part") == "open", 1).otherwise(-1)
    sales = F.col("store_weekly_sales")
    return versions.groupBy(*STORE_WEEK).agg(
        F.sum(sign).alias("row_count"),
        F.sum(F.when(sales.isNotNull(), sign).otherwise(0)).alias("sales_count"),
        F.coalesce(F.sum(F.when(F.col("part") == "open", sales).otherwise(-sales)), F.lit(0))
        .cast("decimal(38,2)").alias("total_sales"),
    )


def update_week_totals(wh: Warehouse) -> str:
    """Store the changes of every batch that has none stored yet; returns the table's folder."""
    table = f"{wh.location}/store_week_changes"
    for batch_no, run_ts in wh.completed():
        part = f"{table}/batch_no={batch_no}"
        if not path_exists(wh.spark, f"{part}/_SUCCESS"):
            (total_changes(wh.version_changes(batch_no)).withColumn("changed_at", ts_literal(run_ts))
             .write.mode("overwrite").parquet(part))
    return table


def periods_of(changes: DataFrame) -> DataFrame:
    """The longest periods in which a store week's figures stay the same, from their changes.

    A store week has at most one change per batch, so its window stays small.
    """
    line = Window.partitionBy(*STORE_WEEK).orderBy("changed_at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_once = changes.groupBy(*STORE_WEEK, "changed_at").agg(*[F.sum(c).alias(c) for c in FIGURES])
    moved = at_once.where(" or ".join(f"{c} <> 0" for c in FIGURES))
    return moved.select(
        *STORE_WEEK, F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(line).alias("valid_to"),
        F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("sales_count").over(so_far).alias("sales_count"),
        F.sum("total_sales").over(so_far).cast("decimal(38,2)").alias("total_sales"),
    ).where("row_count > 0")


def store_week_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every store's weekly sales totals with the periods in which they were current."""
    return periods_of(spark.read.parquet(update_week_totals(open_warehouse(spark, source_dir))))


# The totals at every run instant, then runs of equal ones put together.
STORE_WEEK_HISTORY_SQL = WAREHOUSE_CTES + """
, instants AS (
  SELECT DISTINCT run_ts FROM runs
), totals AS (
  SELECT h.store_id, h.date_id, i.run_ts, count(*) AS row_count,
         count(store_weekly_sales) AS sales_count,
         CAST(coalesce(sum(store_weekly_sales), 0) AS DECIMAL(38,2)) AS total_sales
  FROM history h JOIN instants i
    ON h.valid_from <= i.run_ts AND (h.valid_to IS NULL OR h.valid_to > i.run_ts)
  GROUP BY h.store_id, h.date_id, i.run_ts
), marked AS (
  SELECT *, (row_count, sales_count, total_sales) IS DISTINCT FROM
            lag((row_count, sales_count, total_sales)) OVER (PARTITION BY store_id, date_id ORDER BY run_ts)
            AS starts
  FROM totals
)
SELECT store_id, date_id, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY store_id, date_id ORDER BY run_ts) AS valid_to,
       row_count, sales_count, total_sales
FROM marked WHERE starts
"""
