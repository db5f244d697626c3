"""The rank over a whole table doesn't depend on Spark reusing an exchange."""

from pyspark.sql import functions as F

from tillroll.operators.ranking import dense_rank_desc


def test_rank_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = 200_000
        totals = spark.range(n).select(((F.col("id") * 7919) % n).alias("total"))
        ranked = dense_rank_desc(totals, "total", "rank", partitions=16)
        assert ranked.where(F.col("rank") != n - F.col("total")).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
