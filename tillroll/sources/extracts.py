"""Landed extracts held as text tables, and the landing manifest.

Each extract table holds the fields of landed files exactly as they arrived, one row per data
line, tagged with the ``extract_id`` of its file. They are read **by position**: the first column
is the file id and the following columns are the file's fields in order, whatever they are named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import FIELDS_BY_KIND, MAX_FIELDS


def field_names(n: int) -> list[str]:
    return [f"f{i}" for i in range(1, n + 1)]


def positional_text(df: DataFrame, n_fields: int) -> DataFrame:
    """``extract_id`` plus fields ``f1..fn`` as text, taken by position; missing ones are NULL."""
    cols = df.columns
    fields = []
    for i, name in enumerate(field_names(n_fields)):
        if i + 1 < len(cols):
            fields.append(F.col(cols[i + 1]).cast("string").alias(name))
        else:
            fields.append(F.lit(None).cast("string").alias(name))
    return df.select(F.col(cols[0]).cast("bigint").alias("extract_id"), *fields)


def read_extract_text(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Text rows of one file kind's extract table (``stores``, ``department`` or ``fact``)."""
    return positional_text(spark.read.parquet(path), len(FIELDS_BY_KIND[kind]))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("extract_id").cast("bigint"),
        F.col("batch_no").cast("bigint"),
        "file_kind",
        "file_name",
        F.col("landed_at").cast("timestamp_ntz"),
    )


def run_times(manifest: DataFrame) -> DataFrame:
    """One row per batch: ``batch_no`` and ``run_ts``, the latest landing instant of its files."""
    return manifest.groupBy("batch_no").agg(F.max("landed_at").alias("run_ts"))


class LandedExtracts:
    """The landed text tables and manifest of one landing area, addressed by table name.

    ``paths`` maps ``stores``, ``department``, ``fact`` and ``manifest`` (and optionally
    ``requests``) to Parquet locations.
    """

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = spark
        self.paths = dict(paths)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "LandedExtracts":
        """The standard table names inside one folder."""
        folder = folder.rstrip("/")
        return cls(spark, {
            "stores": f"{folder}/store_extract.parquet",
            "department": f"{folder}/dept_sales_extract.parquet",
            "fact": f"{folder}/fact_extract.parquet",
            "manifest": f"{folder}/extract_manifest.parquet",
            "requests": f"{folder}/dashboard_request.parquet",
        })

    def text(self, kind: str) -> DataFrame:
        return read_extract_text(self.spark, self.paths[kind], kind)

    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.paths["manifest"])

    def requests(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["requests"])
