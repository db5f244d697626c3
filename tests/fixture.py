"""A hand-sized landing area: three stores files, sales and features, in one or more batches.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

T1 = dt.datetime(2024, 1, 1, 0, 0, 0)
T2 = dt.datetime(2024, 2, 1, 0, 0, 0)

STORES = [("1", "A", "150000"), ("2", "B", "90000")]
SALES = [
    ("1", "1", "02/05/2010", "100.00", "FALSE"),
    ("1", "2", "02/05/2010", "200.50", "FALSE"),
    ("1", "1", "02/12/2010", "300.00", "TRUE"),
    ("2", "1", "2/12/2010", "-25.25", "FALSE"),
    ("2", "1", "02/19/2010", "NA", "FALSE"),
    ("3", "1", "02/19/2010", "50.00", "true"),
]
FEATURES = [
    ("1", "02/05/2010", "40.505", "2.5", "NA", "NA", "NA", "NA", "NA", "210.1234567", "8.1", "FALSE"),
    ("1", "02/12/2010", "38.25", "2.55", "10.00", "20.00", "", "null", "NULL", "210.5", "8.1", "TRUE"),
    ("2", "02/12/2010", "30", "2.6", "NA", "NA", "NA", "NA", "NA", "200", "7.5", "TRUE"),
    ("2", "02/26/2010", "35", "2.7", "NA", "NA", "NA", "NA", "NA", "201", "7.5", "TRUE"),
]

STORE_COLS = "extract_id bigint, store string, type string, size string"
SALES_COLS = ("extract_id bigint, store string, dept string, date string, weekly_sales string, "
              "is_holiday string")
FEATURE_COLS = ("extract_id bigint, store string, date string, temperature string, "
                "fuel_price string, markdown1 string, markdown2 string, markdown3 string, "
                "markdown4 string, markdown5 string, cpi string, unemployment string, "
                "is_holiday string")
MANIFEST_COLS = ("extract_id bigint, batch_no bigint, file_kind string, file_name string, "
                 "landed_at timestamp_ntz")


def write_landing(spark: SparkSession, folder: str, batches: list[dict]) -> str:
    """Write extract tables for ``batches``: each a dict with stores, sales, features, ts."""
    stores, sales, feats, manifest = [], [], [], []
    for b, batch in enumerate(batches, start=1):
        base = 100 * b
        stores += [(base + 1, *r) for r in batch.get("stores", STORES)]
        sales += [(base + 2, *r) for r in batch.get("sales", SALES)]
        feats += [(base + 3, *r) for r in batch.get("features", FEATURES)]
        ts = batch["ts"]
        manifest += [
            (base + 1, b, "stores", f"b{b}/stores.csv", ts),
            (base + 2, b, "department", f"b{b}/department.csv", ts),
            (base + 3, b, "fact", f"b{b}/fact.csv", ts),
        ]
    spark.createDataFrame(stores, STORE_COLS).write.parquet(f"{folder}/store_extract.parquet")
    spark.createDataFrame(sales, SALES_COLS).write.parquet(f"{folder}/dept_sales_extract.parquet")
    spark.createDataFrame(feats, FEATURE_COLS).write.parquet(f"{folder}/fact_extract.parquet")
    spark.createDataFrame(manifest, MANIFEST_COLS).write.parquet(
        f"{folder}/extract_manifest.parquet"
    )
    spark.createDataFrame(
        [], "request_id bigint, requested_at timestamp_ntz, session_key string, date_start date, "
            "date_end date, store_ids string, dept_ids string, holiday_filter string"
    ).write.parquet(f"{folder}/dashboard_request.parquet")
    return folder


def edited(rows, match, new_values: dict[int, str]):
    """Copy of ``rows`` with fields replaced in the rows for which ``match(row)`` holds."""
    out = []
    for r in rows:
        if match(r):
            r = tuple(new_values.get(i, v) for i, v in enumerate(r))
        out.append(r)
    return out
