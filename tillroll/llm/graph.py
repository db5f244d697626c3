"""Connected components of links between rows, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_work_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that later steps survive lost executors."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours to the least of them. Edges lead from ``a`` to a smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def _skip_levels(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node that it is linked to, or to itself."""
    up = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(up.withColumnRenamed("a", "_b"), F.col("b") == F.col("_b"), "left")
            .select("a", F.coalesce("least", "b").alias("b")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every edge ends in a node that starts none, and no node starts two."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("starts")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("starts")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("starts").alias("starts"), F.min("starts").alias("least"))
    return not nodes.agg(F.max(F.expr("starts > 1 or starts = 1 and least = 0"))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), the component being its least node.

    ``links`` has columns ``a`` and ``b`` in any order. Nodes without links are not returned. Edges
    are moved towards the least node of their surroundings until every node points to it.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges = stored(_skip_levels(_towards_least(edges)), "edges")
        if _settled(edges):
            break
    own = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
