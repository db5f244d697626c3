"""Reports on the landed extracts of each batch: duplicates, rule violations, gaps, summaries.

Each types the landed extracts that it needs and reads no others, so a bad number elsewhere does
not stop it. Only the data quality report reads the warehouse's raw tables, as it scans them often.
Every report is a keyed aggregation or an anti join on batch and key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import null_tokens, us_date
from tillroll.operators.loads import type_features, type_sales, type_stores
from tillroll.operators.scd import differs
from tillroll.operators.star import total_of
from tillroll.plans.context import open_warehouse
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.schemas import MARKDOWNS
from tillroll.sources.extracts import LandedExtracts

SALES_ROW = ["store_id", "dept_id", "dt", "weekly_sales", "isholiday"]
FEATURE_MEASURES = ["temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment"]
CHECKS = (
    "sales_null_key", "sales_bad_date", "sales_repeated_row", "sales_conflicting_key",
    "sales_store_unknown", "sales_no_features", "stores_repeated_id", "features_repeated_key",
)


def landed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows of every landed file; no other extract is read."""
    landed = LandedExtracts.in_folder(spark, source_dir)
    return type_sales(landed.text("department"), landed.manifest())


def landed_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed store rows of every landed file; no other extract is read."""
    landed = LandedExtracts.in_folder(spark, source_dir)
    return type_stores(landed.text("stores"), landed.manifest())


def landed_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed feature rows of every landed file; no other extract is read."""
    landed = LandedExtracts.in_folder(spark, source_dir)
    return type_features(landed.text("fact"), landed.manifest())


def sales_dedup_of(sales: DataFrame) -> DataFrame:
    """Distinct typed sales rows per batch (NULLs equal), with how many copies landed."""
    return sales.groupBy("batch_no", *SALES_ROW).agg(F.count(F.lit(1)).alias("copies"))


def sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct typed sales rows per batch with their number of copies."""
    return sales_dedup_of(landed_sales(spark, source_dir))


def store_week_features_of(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Each store week's sales with the features of that week, or of the nearest earlier one.

    Weeks and feature dates of a batch and store are put on one time line, where each week sees the
    last feature date so far; the features then join on equal keys. A store has at most a few hundred
    weeks. Repeated rows count once; features that differ within a date give a row each. Weeks before
    a store's first features have none.
    """
    store = ["batch_no", "store_id"]
    known = F.col("store_id").isNotNull() & F.col("dt").isNotNull()
    weeks = (sales_dedup_of(sales).where(known).groupBy(*store, "dt")
             .agg(total_of("weekly_sales").alias("week_sales")))
    features = features.where(known).select(
        *store, F.col("dt").alias("features_dt"), *FEATURE_MEASURES).distinct()
    so_far = Window.partitionBy(*store).orderBy("dt").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dates = features.select(*store, F.col("features_dt").alias("dt"), "features_dt").distinct()
    line = weeks.unionByName(dates, allowMissingColumns=True).withColumn(
        "features_dt", F.max("features_dt").over(so_far)).where(F.col("week_sales").isNotNull())
    return line.join(features, [*store, "features_dt"], "left").select(
        *store, "dt", "week_sales", "features_dt", *FEATURE_MEASURES)


def store_week_features_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store weeks joined to their economic features or the nearest earlier ones."""
    return store_week_features_of(landed_sales(spark, source_dir), landed_features(spark, source_dir))


def _count_by_batch(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("batch_no").agg(F.count(F.lit(1)).alias("failing")).withColumn(
        "check_name", F.lit(name)
    )


def data_quality_of(
    sales: DataFrame, bad_dates: DataFrame, stores: DataFrame, features: DataFrame,
    batches: DataFrame,
) -> DataFrame:
    """Rule violations per batch; every batch gets every check, zero counts included."""
    null_key = sales.where(
        F.col("store_id").isNull() | F.col("dept_id").isNull() | F.col("dt").isNull()
    )
    copies = sales_dedup_of(sales).where(F.col("copies") > 1).groupBy("batch_no").agg(
        F.sum(F.col("copies") - 1).alias("failing")
    ).withColumn("check_name", F.lit("sales_repeated_row"))
    keyed = sales.where(
        F.col("store_id").isNotNull() & F.col("dept_id").isNotNull() & F.col("dt").isNotNull()
    )
    row = F.struct("weekly_sales", "isholiday")
    conflicts = keyed.groupBy("batch_no", "store_id", "dept_id", "dt").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    ).where(differs(F.col("lo"), F.col("hi"), ["weekly_sales", "isholiday"]))
    known = stores.where(F.col("store_id").isNotNull()).select("batch_no", "store_id").distinct()
    unknown = sales.where(F.col("store_id").isNotNull()).join(
        known, ["batch_no", "store_id"], "left_anti"
    )
    feat_keys = features.where(F.col("store_id").isNotNull() & F.col("dt").isNotNull()).select(
        "batch_no", "store_id", "dt"
    )
    no_features = sales.where(F.col("store_id").isNotNull() & F.col("dt").isNotNull()).join(
        feat_keys.distinct(), ["batch_no", "store_id", "dt"], "left_anti"
    )
    repeated_ids = stores.where(F.col("store_id").isNotNull()).groupBy(
        "batch_no", "store_id"
    ).count().where(F.col("count") > 1)
    repeated_feats = feat_keys.groupBy("batch_no", "store_id", "dt").count().where(
        F.col("count") > 1
    )
    found = reduce(DataFrame.unionByName, [
        _count_by_batch(null_key, "sales_null_key"),
        _count_by_batch(bad_dates, "sales_bad_date"),
        copies,
        _count_by_batch(conflicts, "sales_conflicting_key"),
        _count_by_batch(unknown, "sales_store_unknown"),
        _count_by_batch(no_features, "sales_no_features"),
        _count_by_batch(repeated_ids, "stores_repeated_id"),
        _count_by_batch(repeated_feats, "features_repeated_key"),
    ])
    grid = batches.select("batch_no", F.explode(F.array(*[F.lit(c) for c in CHECKS])).alias(
        "check_name"
    ))
    return grid.join(found, ["batch_no", "check_name"], "left").select(
        "batch_no", "check_name", F.coalesce(F.col("failing"), F.lit(0)).cast("bigint").alias(
            "failing"
        )
    )


def bad_sales_dates(landed: LandedExtracts) -> DataFrame:
    """Sales rows whose date text is present but is not a month/day/year date."""
    files = landed.manifest().where(F.col("file_kind") == "department").select(
        "extract_id", "batch_no"
    )
    rows = landed.text("department").join(files, "extract_id").select(
        "batch_no", null_tokens("f3").alias("date_text")
    )
    return rows.where(F.col("date_text").isNotNull() & us_date("date_text").isNull())


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, counts of rule violations in the landed sales, stores and features."""
    wh = open_warehouse(spark, source_dir)
    batches = wh.run_log().select("batch_no")
    return data_quality_of(
        wh.raw("raw_sales"), bad_sales_dates(wh.landed), wh.raw("raw_stores"),
        wh.raw("raw_features"), batches,
    )


def holiday_disagreement_of(sales: DataFrame) -> DataFrame:
    s = sales.where(F.col("dt").isNotNull())
    agg = s.groupBy("batch_no", "dt").agg(
        F.count(F.when(F.col("isholiday"), 1)).alias("true_rows"),
        F.count(F.when(~F.col("isholiday"), 1)).alias("false_rows"),
        F.count_distinct(F.when(F.col("isholiday"), F.col("store_id"))).alias("true_stores"),
        F.count_distinct(F.when(~F.col("isholiday"), F.col("store_id"))).alias("false_stores"),
    )
    return agg.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))


def holiday_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks where stores disagree on whether the week is a holiday, per batch."""
    return holiday_disagreement_of(landed_sales(spark, source_dir))


def store_attribute_changes_of(stores: DataFrame) -> DataFrame:
    per = stores.where(F.col("store_id").isNotNull()).groupBy("batch_no", "store_id").agg(
        F.max("store_type").alias("type"), F.max("store_size").alias("size")
    )
    prev = per.select(
        (F.col("batch_no") + 1).alias("batch_no"), "store_id",
        F.col("type").alias("old_type"), F.col("size").alias("old_size"),
    )
    j = per.join(prev, ["batch_no", "store_id"])
    changed = ~F.col("type").eqNullSafe(F.col("old_type")) | ~F.col("size").eqNullSafe(
        F.col("old_size")
    )
    return j.where(changed).select(
        "store_id", "batch_no", "old_type", F.col("type").alias("new_type"), "old_size",
        F.col("size").alias("new_size"),
    )


def store_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store type and size changes between consecutive batches."""
    return store_attribute_changes_of(landed_stores(spark, source_dir))


def feature_gaps_of(sales: DataFrame, features: DataFrame) -> DataFrame:
    s = sales.where(F.col("store_id").isNotNull() & F.col("dt").isNotNull())
    per = s.groupBy("batch_no", "store_id", "dt").agg(F.count(F.lit(1)).alias("sales_rows"))
    f = features.where(F.col("store_id").isNotNull() & F.col("dt").isNotNull()).select(
        "batch_no", "store_id", "dt"
    ).distinct()
    return per.join(f, ["batch_no", "store_id", "dt"], "left_anti")


def feature_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store weeks with sales but no economic features, per batch."""
    return feature_gaps_of(landed_sales(spark, source_dir), landed_features(spark, source_dir))


FEATURE_VALUES = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
                  "markdown4", "markdown5", "cpi", "unemployment", "isholiday"]


def features_weekly_summary_of(features: DataFrame) -> DataFrame:
    f = features.where(F.col("store_id").isNotNull() & F.col("dt").isNotNull()).select(
        "batch_no", "store_id", "dt", *FEATURE_VALUES
    ).distinct()
    md = [F.coalesce(F.sum(f"markdown{i}"), F.lit(0)) for i in range(1, 6)]
    return f.groupBy("batch_no", "dt").agg(
        F.count_distinct("store_id").alias("stores"),
        F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
        F.avg(F.col("fuel_price").cast("double")).alias("avg_fuel_price"),
        F.avg(F.col("cpi").cast("double")).alias("avg_cpi"),
        F.avg(F.col("unemployment").cast("double")).alias("avg_unemployment"),
        reduce(lambda a, b: a + b, md).cast("decimal(38,2)").alias("markdown_total"),
    )


def features_weekly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly averages of the economic factors across stores, per batch."""
    return features_weekly_summary_of(landed_features(spark, source_dir))


def approx_distinct_counts_of(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates per batch of distinct stores, store-departments and sales keys."""
    pair = F.when(F.col("store_id").isNotNull() & F.col("dept_id").isNotNull(),
                  F.struct("store_id", "dept_id"))
    key = F.when(F.col("store_id").isNotNull() & F.col("dept_id").isNotNull()
                 & F.col("dt").isNotNull(), F.struct("store_id", "dept_id", "dt"))
    return sales.groupBy("batch_no").agg(
        F.approx_count_distinct("store_id", rsd).alias("stores"),
        F.approx_count_distinct(pair, rsd).alias("pairs"),
        F.approx_count_distinct(key, rsd).alias("keys"),
    )


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct stores, store-departments and sales keys per batch."""
    return approx_distinct_counts_of(landed_sales(spark, source_dir))


# SQL statements of the reports above; the tests run them on DuckDB and compare them with the jobs.

SALES_DEDUP_SQL = WAREHOUSE_CTES + """
SELECT batch_no, store_id, dept_id, dt, weekly_sales, isholiday, count(*) AS copies
FROM raw_sales GROUP BY ALL
"""
STORE_WEEK_FEATURES_JOIN_SQL = WAREHOUSE_CTES + f"""
, weeks AS (
  SELECT batch_no, store_id, dt,
         CAST(coalesce(sum(weekly_sales), 0) AS DECIMAL(38,2)) AS week_sales
  FROM (SELECT DISTINCT batch_no, store_id, dept_id, dt, weekly_sales, isholiday FROM raw_sales)
  WHERE store_id IS NOT NULL AND dt IS NOT NULL GROUP BY batch_no, store_id, dt
), measured AS (
  SELECT DISTINCT batch_no, store_id, dt AS features_dt, {', '.join(FEATURE_MEASURES)}
  FROM raw_features WHERE store_id IS NOT NULL AND dt IS NOT NULL
), matched AS (
  SELECT w.batch_no, w.store_id, w.dt, any_value(w.week_sales) AS week_sales,
         max(m.features_dt) AS features_dt
  FROM weeks w LEFT JOIN measured m
    ON m.batch_no = w.batch_no AND m.store_id = w.store_id AND m.features_dt <= w.dt
  GROUP BY w.batch_no, w.store_id, w.dt
)
SELECT w.batch_no, w.store_id, w.dt, w.week_sales, w.features_dt, {', '.join(FEATURE_MEASURES)}
FROM matched w LEFT JOIN measured m USING (batch_no, store_id, features_dt)
"""
DATA_QUALITY_REPORT_SQL = WAREHOUSE_CTES + """
, checks(check_name) AS (VALUES ('sales_null_key'), ('sales_bad_date'), ('sales_repeated_row'),
  ('sales_conflicting_key'), ('sales_store_unknown'), ('sales_no_features'),
  ('stores_repeated_id'), ('features_repeated_key'))
, found AS (
  SELECT batch_no, 'sales_null_key' AS check_name, count(*) AS failing FROM raw_sales
  WHERE store_id IS NULL OR dept_id IS NULL OR dt IS NULL GROUP BY batch_no
  UNION ALL
  SELECT batch_no, 'sales_bad_date', count(*) FROM raw_sales
  WHERE date_text IS NOT NULL AND dt IS NULL GROUP BY batch_no
  UNION ALL
  SELECT batch_no, 'sales_repeated_row', sum(n - 1) FROM (
    SELECT batch_no, count(*) AS n FROM raw_sales
    GROUP BY batch_no, store_id, dept_id, dt, weekly_sales, isholiday) GROUP BY batch_no
  UNION ALL
  SELECT batch_no, 'sales_conflicting_key', count(*) FROM (
    SELECT batch_no FROM (SELECT DISTINCT batch_no, store_id, dept_id, dt, weekly_sales, isholiday
      FROM raw_sales WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND dt IS NOT NULL)
    GROUP BY batch_no, store_id, dept_id, dt HAVING count(*) > 1) GROUP BY batch_no
  UNION ALL
  SELECT s.batch_no, 'sales_store_unknown', count(*) FROM raw_sales s
  WHERE s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_stores t
    WHERE t.batch_no = s.batch_no AND t.store_id = s.store_id) GROUP BY s.batch_no
  UNION ALL
  SELECT s.batch_no, 'sales_no_features', count(*) FROM raw_sales s
  WHERE s.store_id IS NOT NULL AND s.dt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_features f
    WHERE f.batch_no = s.batch_no AND f.store_id = s.store_id AND f.dt = s.dt) GROUP BY s.batch_no
  UNION ALL
  SELECT batch_no, 'stores_repeated_id', count(*) FROM (SELECT batch_no FROM raw_stores
    WHERE store_id IS NOT NULL GROUP BY batch_no, store_id HAVING count(*) > 1) GROUP BY batch_no
  UNION ALL
  SELECT batch_no, 'features_repeated_key', count(*) FROM (SELECT batch_no FROM raw_features
    WHERE store_id IS NOT NULL AND dt IS NOT NULL GROUP BY batch_no, store_id, dt
    HAVING count(*) > 1) GROUP BY batch_no
)
SELECT r.batch_no, c.check_name, CAST(coalesce(f.failing, 0) AS BIGINT) AS failing
FROM runs r CROSS JOIN checks c
LEFT JOIN found f ON f.batch_no = r.batch_no AND f.check_name = c.check_name
"""
HOLIDAY_DISAGREEMENT_SQL = WAREHOUSE_CTES + """
SELECT batch_no, dt, count(*) FILTER (WHERE isholiday) AS true_rows,
       count(*) FILTER (WHERE NOT isholiday) AS false_rows,
       count(DISTINCT store_id) FILTER (WHERE isholiday) AS true_stores,
       count(DISTINCT store_id) FILTER (WHERE NOT isholiday) AS false_stores
FROM raw_sales WHERE dt IS NOT NULL GROUP BY batch_no, dt
HAVING count(*) FILTER (WHERE isholiday) > 0 AND count(*) FILTER (WHERE NOT isholiday) > 0
"""
STORE_ATTRIBUTE_CHANGES_SQL = WAREHOUSE_CTES + """
, per AS (
  SELECT batch_no, store_id, max(store_type) AS t, max(store_size) AS s FROM raw_stores
  WHERE store_id IS NOT NULL GROUP BY batch_no, store_id
)
SELECT n.store_id, n.batch_no, o.t AS old_type, n.t AS new_type, o.s AS old_size, n.s AS new_size
FROM per n JOIN per o ON o.store_id = n.store_id AND o.batch_no = n.batch_no - 1
WHERE n.t IS DISTINCT FROM o.t OR n.s IS DISTINCT FROM o.s
"""
FEATURE_GAPS_SQL = WAREHOUSE_CTES + """
SELECT s.batch_no, s.store_id, s.dt, count(*) AS sales_rows FROM raw_sales s
WHERE s.store_id IS NOT NULL AND s.dt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_features f
  WHERE f.batch_no = s.batch_no AND f.store_id = s.store_id AND f.dt = s.dt)
GROUP BY s.batch_no, s.store_id, s.dt
"""
FEATURES_WEEKLY_SUMMARY_SQL = WAREHOUSE_CTES + """
, d AS (
  SELECT DISTINCT batch_no, store_id, dt, temperature, fuel_price, markdown1, markdown2, markdown3,
         markdown4, markdown5, cpi, unemployment, isholiday
  FROM raw_features WHERE store_id IS NOT NULL AND dt IS NOT NULL
)
SELECT batch_no, dt, count(DISTINCT store_id) AS stores,
       avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
       avg(CAST(fuel_price AS DOUBLE)) AS avg_fuel_price, avg(CAST(cpi AS DOUBLE)) AS avg_cpi,
       avg(CAST(unemployment AS DOUBLE)) AS avg_unemployment,
       CAST(coalesce(sum(markdown1), 0) + coalesce(sum(markdown2), 0) + coalesce(sum(markdown3), 0)
            + coalesce(sum(markdown4), 0) + coalesce(sum(markdown5), 0) AS DECIMAL(38,2))
         AS markdown_total
FROM d GROUP BY batch_no, dt
"""
