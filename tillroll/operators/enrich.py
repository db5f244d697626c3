"""The wide sales table: each batch's sales joined to its features and stores, plus audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_key
from tillroll.operators.scd import batch_facts
from tillroll.schemas import AUDIT_LABELS, ENRICHED_COLUMNS, FACT_KEY, MEASURES


def process_ids(runs: DataFrame) -> DataFrame:
    """One process id per batch run, derived from the batch and its run instant so reruns agree."""
    return runs.select(
        "batch_no",
        "run_ts",
        F.concat(
            F.lit("load-"), F.col("batch_no").cast("string"), F.lit("-"),
            F.date_format("run_ts", "yyyyMMdd'T'HHmmss.SSSSSS"),
        ).alias("process_id"),
    )


#: Columns of the wide table that all rows of a batch have in common.
AUDIT_COLUMNS = (*AUDIT_LABELS, "process_id", "insert_dts", "update_dts")


def with_audit(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the audit columns, which follow from each row's batch and its run instant."""
    labels = {name: F.lit(value) for name, value in AUDIT_LABELS.items()}
    instants = {name: F.col("run_ts") for name in ("insert_dts", "update_dts")}
    return rows.join(F.broadcast(process_ids(runs)), "batch_no").withColumns(labels | instants)


def with_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Left join on batch, store and date; the features file's own holiday flag is dropped.

    Repeated feature rows multiply sales rows, and NULL keys never match.
    """
    f = features.drop("extract_id", "isholiday")
    return sales.join(f, ["batch_no", "store_id", "dt"], "left")


def with_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join on batch and store; repeated store rows multiply sales rows."""
    s = stores.drop("extract_id")
    return sales.join(s, ["batch_no", "store_id"], "left")


def sales_facts(sales: DataFrame, features: DataFrame, stores: DataFrame, tasks: int) -> DataFrame:
    """One row per batch and sales key of the wide table, ``skipped`` where the key's rows differ there.

    The wide table holds every combination of a key's sales, features and store rows, so its rows differ
    exactly if those of one of the three do. Each is therefore reduced to one row before they are joined.

    A store week's rows of all batches lie in one of ``tasks`` partitions. What groups them by sales key
    later on needs no other shuffle.
    """
    week = ["store_id", "date_id"]
    sales = sales.withColumn("date_id", date_key("dt")).repartition(tasks, *week)
    features = features.withColumn("date_id", date_key("dt")).repartition(tasks, *week)
    sold = batch_facts(sales, ["batch_no", *FACT_KEY], ["weekly_sales", "isholiday"]).alias("s")
    factors = [c for c in MEASURES if c != "store_weekly_sales"]
    known = batch_facts(features, ["batch_no", *week], factors).hint("shuffle_hash").alias("f")
    # One row per store and batch.
    sizes = F.broadcast(batch_facts(stores, ["batch_no", "store_id"], ["store_type", "store_size"])).alias("t")
    # The batch is compared as a range: as a join key it would make Spark deal the rows out anew.
    same_week = [F.col(f"s.{c}") == F.col(f"f.{c}") for c in week]
    same_batch = F.col("f.batch_no").between(F.col("s.batch_no"), F.col("s.batch_no"))
    joined = sold.join(known, [*same_week, same_batch], "left").join(
        sizes, [F.col("s.batch_no") == F.col("t.batch_no"), F.col("s.store_id") == F.col("t.store_id")], "left")
    return joined.select(
        "s.batch_no", *[f"s.{c}" for c in FACT_KEY], "store_size", "store_type",
        F.col("weekly_sales").alias("store_weekly_sales"), *factors, "isholiday",
        (F.col("s.skipped") | F.coalesce("f.skipped", F.lit(False)) | F.coalesce("t.skipped", F.lit(False)))
        .alias("skipped"),
    )


def enrich(
    sales: DataFrame, features: DataFrame, stores: DataFrame, runs: DataFrame, tasks: int,
) -> DataFrame:
    """Build the wide table for every batch present in ``sales``, in ``tasks`` partitions.

    With few enough rows in each, a partition's features fit in memory and nothing has to be sorted.

    ``runs`` holds ``batch_no`` and ``run_ts`` (one row per batch); the insert and update
    instants are the batch's run instant. The runs table has one row per batch, so Spark
    broadcasts it.
    """
    week = ["batch_no", "store_id", "dt"]
    sales = sales.drop("extract_id").repartition(tasks, *week)
    features = features.repartition(tasks, *week).hint("shuffle_hash")
    joined = with_stores(with_features(sales, features), stores)
    out = with_audit(joined, runs).select(
        F.col("batch_no"),
        F.col("store_id"),
        F.col("dept_id"),
        date_key("dt").alias("date_id"),
        F.col("store_size"),
        F.col("store_type"),
        F.col("weekly_sales").alias("store_weekly_sales"),
        "fuel_price", "temperature", "unemployment", "cpi",
        "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
        F.col("isholiday"),
        *AUDIT_COLUMNS,
    )
    return out.select(*ENRICHED_COLUMNS)
