"""Stored tables: atomic replacement and named views.

A table is replaced by writing a new version folder and only then recording it as published, so
a failed write never disturbs readers: they keep reading the last published version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import path_exists


def replace_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the new version of the table at ``root`` and publish it; returns its path."""
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/_published"
    )
    return path


def published_version(spark: SparkSession, root: str) -> str | None:
    published = f"{root.rstrip('/')}/_published"
    if not path_exists(spark, published):
        return None
    log = spark.read.schema("version string").json(published)
    row = log.agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The last published version of the table at ``root``."""
    version = published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name without storing a copy."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
