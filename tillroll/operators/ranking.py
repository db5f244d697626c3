"""Ranking over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def dense_rank_desc(df: DataFrame, column: str, rank_name: str, partitions: int = 0) -> DataFrame:
    """Add the dense rank of ``column`` in descending order (equal values share a rank).

    The distinct values are range-partitioned in descending order, ranked inside each
    partition, and shifted by the number of distinct values in all earlier partitions
    (one small row per partition). No task ever holds more than one range of values.
    """
    values = df.select(column).distinct()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = values.repartitionByRange(n, F.col(column).desc_nulls_last()).withColumn(
        "_pid", F.spark_partition_id()
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(column).desc_nulls_last())),
    )
    # Both uses below must see the same ranges, so they are stored once.
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task running sum over them is bounded by ``n``.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint").alias(
            rank_name
        )
    )
    return df.join(ranks, df[column].eqNullSafe(ranks[column]), "left").drop(ranks[column])
