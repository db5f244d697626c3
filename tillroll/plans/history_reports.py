"""Reports on how the sales history changed from batch to batch.

They read the per-batch change statuses and versions the pipeline stores, so each is a scan of
narrow columns followed by one keyed aggregation or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.context import open_warehouse
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.schemas import FACT_KEY, TRACKED

KEY = list(FACT_KEY)


def _reported(changes: DataFrame) -> DataFrame:
    """(batch, key) pairs where the batch had rows for the key, skipped ones included."""
    return changes.where(F.col("status") != "absent").select("batch_no", *KEY)


def version_counts_of(history: DataFrame) -> DataFrame:
    per_key = history.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))


def version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many sales keys have one, two, ... versions."""
    return version_counts_of(open_warehouse(spark, source_dir).history())


def restated_facts_of(history: DataFrame) -> DataFrame:
    """Each version with a predecessor: when it changed, which tracked columns, sales delta."""
    cur = history.select(*KEY, "valid_from", *[F.col(c).alias(f"n_{c}") for c in TRACKED])
    old = history.where(F.col("valid_to").isNotNull()).select(
        *KEY, F.col("valid_to").alias("valid_from"), *[F.col(c).alias(f"o_{c}") for c in TRACKED]
    )
    j = cur.join(old, KEY + ["valid_from"])
    names = F.array(*[
        F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in TRACKED
    ])
    return j.select(
        *KEY,
        F.col("valid_from").alias("changed_at"),
        F.col("o_store_weekly_sales").alias("old_sales"),
        F.col("n_store_weekly_sales").alias("new_sales"),
        (F.col("n_store_weekly_sales") - F.col("o_store_weekly_sales")).alias("sales_delta"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"),
    )


def restated_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every restatement of a sales fact."""
    return restated_facts_of(open_warehouse(spark, source_dir).history())


def restatement_impact_of(open_by_batch: DataFrame, batches: list[int]) -> DataFrame:
    """Per batch and date: reported total before the batch, after it, and the difference.

    Facts current at a batch's instant are the open versions it wrote, so "before" is the
    previous batch's snapshot and "after" is this batch's.
    """
    totals = open_by_batch.groupBy("batch_no", "date_id").agg(
        F.sum("store_weekly_sales").alias("_t"), F.count(F.lit(1)).alias("_rows")
    )
    nxt = {a: b for a, b in zip(batches, batches[1:])}
    shift = F.lit(None).cast("bigint")
    for a, b in nxt.items():
        shift = F.when(F.col("batch_no") == a, F.lit(b)).otherwise(shift)
    before = totals.select(shift.alias("batch_no"), "date_id", F.col("_t").alias("before"))
    before = before.where(F.col("batch_no").isNotNull())
    after = totals.where(F.col("batch_no").isin(list(nxt.values()))).select(
        "batch_no", "date_id", F.col("_t").alias("after")
    )
    j = before.join(after, ["batch_no", "date_id"], "full_outer")
    b_total = F.coalesce(F.col("before"), F.lit(0)).cast("decimal(38,2)")
    a_total = F.coalesce(F.col("after"), F.lit(0)).cast("decimal(38,2)")
    return j.select(
        "batch_no", "date_id", b_total.alias("before_total"), a_total.alias("after_total"),
        (a_total - b_total).cast("decimal(38,2)").alias("delta"),
    )


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each batch changed the weekly totals already reported."""
    wh = open_warehouse(spark, source_dir)
    return restatement_impact_of(wh.open_by_batch(), [b for b, _ in wh.completed()])


def stale_open_facts_of(changes: DataFrame, open_versions: DataFrame, last: int) -> DataFrame:
    absent = changes.where((F.col("batch_no") == last) & (F.col("status") == "absent")).select(*KEY)
    last_seen = _reported(changes).groupBy(*KEY).agg(F.max("batch_no").alias("last_batch_no"))
    opened = open_versions.select(*KEY, F.col("valid_from").alias("vrsn_start_date"))
    return absent.join(last_seen, KEY).join(opened, KEY).select(
        *KEY, "last_batch_no", "vrsn_start_date"
    )


def stale_open_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts still current although the latest batch no longer reports them."""
    wh = open_warehouse(spark, source_dir)
    return stale_open_facts_of(wh.changes(), wh.open_versions(), wh.last_batch())


def key_report_span_of(changes: DataFrame) -> DataFrame:
    return _reported(changes).groupBy(*KEY).agg(
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
        F.count_distinct("batch_no").alias("batches"),
    )


def key_report_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last batch reporting each key, and how many did."""
    return key_report_span_of(open_warehouse(spark, source_dir).changes())


def late_arrivals_of(changes: DataFrame) -> DataFrame:
    """Keys first reported by batch b > 1 inside the date range batch b-1 already covered."""
    rep = _reported(changes)
    first = rep.groupBy(*KEY).agg(F.min("batch_no").alias("first_batch_no"))
    # One row per batch: the date range of its rows.
    cover = rep.groupBy("batch_no").agg(
        F.min("date_id").alias("lo"), F.max("date_id").alias("hi")
    ).select((F.col("batch_no") + 1).alias("first_batch_no"), "lo", "hi")
    j = first.where(F.col("first_batch_no") > 1).join(F.broadcast(cover), "first_batch_no")
    return j.where(F.col("date_id").between(F.col("lo"), F.col("hi"))).select(
        *KEY, "first_batch_no"
    )


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts that arrived a batch late."""
    return late_arrivals_of(open_warehouse(spark, source_dir).changes())


def date_holiday_changes_of(enriched: DataFrame) -> DataFrame:
    per_batch = enriched.where(F.col("date_id").isNotNull()).groupBy("batch_no", "date_id").agg(
        F.bool_or(F.coalesce(F.col("isholiday"), F.lit(False))).alias("isholiday")
    )
    # One date's batches per window partition: bounded by the number of batches.
    w = Window.partitionBy("date_id").orderBy("batch_no")
    s = per_batch.withColumn("old_holiday", F.lag("isholiday").over(w))
    return s.where(F.col("old_holiday").isNotNull() & (F.col("old_holiday") != F.col("isholiday")))\
        .select("date_id", "batch_no", "old_holiday", F.col("isholiday").alias("new_holiday"))


def date_holiday_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date-dimension holiday flags overwritten from one batch to the next."""
    return date_holiday_changes_of(open_warehouse(spark, source_dir).enriched())


# SQL statements of the reports above; the tests run them on DuckDB and compare them with the jobs.

VERSION_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT versions, count(*) AS keys FROM (
  SELECT store_id, dept_id, date_id, count(*) AS versions FROM history
  GROUP BY store_id, dept_id, date_id) GROUP BY versions
"""
_DIFF = ", ".join(
    f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in TRACKED
)
RESTATED_FACTS_SQL = WAREHOUSE_CTES + f"""
SELECT n.store_id, n.dept_id, n.date_id, n.valid_from AS changed_at,
       o.store_weekly_sales AS old_sales, n.store_weekly_sales AS new_sales,
       n.store_weekly_sales - o.store_weekly_sales AS sales_delta,
       list_filter([{_DIFF}], lambda x: x IS NOT NULL) AS changed_columns
FROM history n JOIN history o
  ON o.store_id = n.store_id AND o.dept_id = n.dept_id AND o.date_id = n.date_id
 AND o.valid_to = n.valid_from
"""
RESTATEMENT_IMPACT_SQL = WAREHOUSE_CTES + """
, pairs AS (
  SELECT r.batch_no, r.run_ts AS t_after,
         (SELECT max(p.run_ts) FROM runs p WHERE p.batch_no = r.batch_no - 1) AS t_before
  FROM runs r WHERE r.batch_no >= 2
), valid AS (
  SELECT p.batch_no, h.date_id,
         sum(CASE WHEN h.valid_from <= p.t_before AND (h.valid_to IS NULL OR h.valid_to > p.t_before)
                  THEN h.store_weekly_sales END) AS before_sum,
         count(CASE WHEN h.valid_from <= p.t_before
                     AND (h.valid_to IS NULL OR h.valid_to > p.t_before) THEN 1 END) AS n_before,
         sum(CASE WHEN h.valid_from <= p.t_after AND (h.valid_to IS NULL OR h.valid_to > p.t_after)
                  THEN h.store_weekly_sales END) AS after_sum,
         count(CASE WHEN h.valid_from <= p.t_after
                     AND (h.valid_to IS NULL OR h.valid_to > p.t_after) THEN 1 END) AS n_after
  FROM pairs p, history h GROUP BY p.batch_no, h.date_id
)
SELECT batch_no, date_id, CAST(coalesce(before_sum, 0) AS DECIMAL(38,2)) AS before_total,
       CAST(coalesce(after_sum, 0) AS DECIMAL(38,2)) AS after_total,
       CAST(coalesce(after_sum, 0) - coalesce(before_sum, 0) AS DECIMAL(38,2)) AS delta
FROM valid WHERE n_before > 0 OR n_after > 0
"""
STALE_OPEN_FACTS_SQL = WAREHOUSE_CTES + """
SELECT h.store_id, h.dept_id, h.date_id,
       (SELECT max(k.batch_no) FROM key_batches k WHERE k.store_id = h.store_id
          AND k.dept_id = h.dept_id AND k.date_id = h.date_id) AS last_batch_no,
       h.valid_from AS vrsn_start_date
FROM history h
WHERE h.valid_to IS NULL AND NOT EXISTS (
  SELECT 1 FROM key_batches k WHERE k.batch_no = (SELECT max(batch_no) FROM runs)
    AND k.store_id = h.store_id AND k.dept_id = h.dept_id AND k.date_id = h.date_id)
"""
KEY_REPORT_SPAN_SQL = WAREHOUSE_CTES + """
SELECT store_id, dept_id, date_id, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
       count(DISTINCT batch_no) AS batches
FROM key_batches GROUP BY store_id, dept_id, date_id
"""
LATE_ARRIVALS_SQL = WAREHOUSE_CTES + """
, firsts AS (
  SELECT store_id, dept_id, date_id, min(batch_no) AS first_batch_no FROM key_batches
  GROUP BY store_id, dept_id, date_id
), cover AS (
  SELECT batch_no, min(date_id) AS lo, max(date_id) AS hi FROM key_batches GROUP BY batch_no
)
SELECT f.store_id, f.dept_id, f.date_id, f.first_batch_no
FROM firsts f JOIN cover c ON c.batch_no = f.first_batch_no - 1
WHERE f.first_batch_no > 1 AND f.date_id BETWEEN c.lo AND c.hi
"""
DATE_HOLIDAY_CHANGES_SQL = WAREHOUSE_CTES + """
, seqd AS (
  SELECT date_id, batch_no, isholiday AS new_holiday,
         lag(isholiday) OVER (PARTITION BY date_id ORDER BY batch_no) AS old_holiday
  FROM date_attrs
)
SELECT date_id, batch_no, old_holiday, new_holiday FROM seqd
WHERE old_holiday IS NOT NULL AND old_holiday <> new_holiday
"""
