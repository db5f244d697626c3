"""Checks of landed files before loading, clean sales facts, and what became of landed amounts.

All of it is per batch or per file. Keys and rows are combined by aggregations that start on the map
side, so neither a hot department nor a row that landed many times gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import date_key, null_tokens, us_date
from tillroll.functions.columns import try_fixed, try_id
from tillroll.operators.scd import batch_facts
from tillroll.operators.star import total_of
from tillroll.plans.context import open_warehouse
from tillroll.plans.landing_reports import (
    FEATURE_MEASURES, landed_features, landed_sales, landed_stores,
)
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.schemas import FACT_KEY, FIELDS_BY_KIND, MEASURES
from tillroll.sources.extracts import LandedExtracts
from tillroll.sources.tables import read_table, replace_table

#: Number fields of each file kind with their types; ``id`` stands for whole numbers. Loads fail on
#: other text in them.
NUMBERS = {
    "stores": {"store": "id", "size": "id"},
    "department": {"store": "id", "dept": "id", "weekly_sales": (18, 2)},
    "fact": {"store": "id", "temperature": (10, 2), "fuel_price": (10, 3), "markdown1": (10, 2),
             "markdown2": (10, 2), "markdown3": (10, 2), "markdown4": (10, 2), "markdown5": (10, 2),
             "cpi": (12, 6), "unemployment": (10, 3)},
}


def _unfit(text: Column, number: str | tuple[int, int]) -> Column:
    value = try_id(text) if number == "id" else try_fixed(text, *number)
    return text.isNotNull() & value.isNull()


def check_files(landed: LandedExtracts) -> DataFrame:
    """Per landed file, how many of its values the loads would fail on, and in which fields.

    Files without a manifest row are listed too, without batch and name; loads leave them out. Dates
    that are none are counted apart, as loads take them for missing. The check never fails.
    """
    manifest = landed.manifest().select("file_kind", "extract_id", "batch_no", "file_name")
    checked = None
    for kind, fields in FIELDS_BY_KIND.items():
        text = {name: null_tokens(f"f{i}") for i, name in enumerate(fields, 1)}
        bad = [F.count_if(_unfit(text[name], number)).alias(name) for name, number in NUMBERS[kind].items()]
        date = text.get("date", F.lit(None).cast("string"))
        files = landed.text(kind).groupBy("extract_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(date.isNotNull() & us_date(date).isNull()).alias("bad_dates"), *bad)
        names = [F.when(F.col(name) > 0, F.lit(name)) for name in NUMBERS[kind]]
        files = files.select(
            F.lit(kind).alias("file_kind"), "extract_id", "row_count",
            sum(F.col(name) for name in NUMBERS[kind]).alias("bad_values"),
            F.array_compact(F.array(*names)).alias("bad_fields"), "bad_dates")
        checked = files if checked is None else checked.unionByName(files)
    none = F.lit(0).cast("bigint")
    return manifest.join(checked, ["file_kind", "extract_id"], "full_outer").select(
        "file_kind", "extract_id", "batch_no", "file_name",
        F.coalesce("row_count", none).alias("row_count"),
        F.coalesce("bad_values", none).alias("bad_values"),
        F.coalesce("bad_fields", F.array().cast("array<string>")).alias("bad_fields"),
        F.coalesce("bad_dates", none).alias("bad_dates"))


def landed_file_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file with the values and fields that would make its load fail."""
    return check_files(LandedExtracts.in_folder(spark, source_dir))


CLEAN_VALUES = ("store_size", "store_type", *MEASURES, "isholiday")


def clean_facts(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per batch and sales key, with ``skipped`` where the key's rows contradict each other.

    Store types are put in upper case without outer spaces, each store has its greatest type and size,
    and a date is a holiday if any sales row of it says so. Nothing missing is filled in.
    """
    kind = F.upper(F.trim("store_type"))
    attributes = stores.groupBy("batch_no", "store_id").agg(
        F.max(F.when(kind != "", kind)).alias("store_type"), F.max("store_size").alias("store_size"))
    holidays = sales.groupBy("batch_no", "dt").agg(F.bool_or("isholiday").alias("isholiday"))
    measures = features.select("batch_no", "store_id", "dt", *FEATURE_MEASURES).distinct()
    rows = (sales.select("batch_no", "store_id", "dept_id", "dt", F.col("weekly_sales").alias("store_weekly_sales"))
            .distinct()
            .join(holidays, ["batch_no", "dt"])
            .join(measures, ["batch_no", "store_id", "dt"], "left")
            .join(attributes, ["batch_no", "store_id"], "left"))
    return batch_facts(rows.withColumn("date_id", date_key("dt")), ("batch_no", *FACT_KEY), CLEAN_VALUES)


def rejected_rows(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """The sales rows that no clean fact stands for, with the reason."""
    key = ["batch_no", *FACT_KEY]
    sales = sales.withColumn("date_id", date_key("dt"))
    contradicted = facts.where("skipped").select(*key, F.lit("conflicting_key").alias("conflict"))
    no_key = F.col("store_id").isNull() | F.col("dept_id").isNull() | F.col("date_id").isNull()
    return sales.join(contradicted, key, "left").withColumn(
        "reason", F.when(no_key, "null_key").otherwise(F.col("conflict"))
    ).where(F.col("reason").isNotNull()).select(
        "batch_no", "extract_id", "store_id", "dept_id", "dt", "weekly_sales", "reason")


def clean_sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean fact table of every batch; replaces its stored copy and that of the rejected rows."""
    root = f"{open_warehouse(spark, source_dir, refresh=False).location}/clean"
    sales = landed_sales(spark, source_dir)
    replace_table(clean_facts(sales, landed_features(spark, source_dir), landed_stores(spark, source_dir)),
                  f"{root}/checked")
    checked = read_table(spark, f"{root}/checked")
    replace_table(rejected_rows(sales, checked), f"{root}/rejected")
    return checked.where(~F.col("skipped")).select(
        "batch_no", *FACT_KEY, *CLEAN_VALUES[:2], *MEASURES, "isholiday")


def reconcile(sales: DataFrame, kept_out: DataFrame, history: DataFrame) -> DataFrame:
    """Landed amounts per batch and store, and where they went.

    ``kept_out`` holds the sales rows that the history leaves out, and ``history`` the versions current
    at each batch's run instant. ``unexplained`` is 0 unless the history lost or altered an amount.
    """
    key = ["batch_no", "store_id", "dept_id", "date_id"]
    sold = F.coalesce(F.col("weekly_sales"), F.lit(0))
    landed = sales.withColumn("date_id", date_key("dt")).groupBy(*key).agg(
        F.sum(sold).alias("landed"), F.max(sold).alias("once"))
    conflicts = kept_out.where("reason = 'conflicting_key'").select(
        "batch_no", "store_id", "dept_id", date_key("dt").alias("date_id"), F.lit(True).alias("conflict")).distinct()
    known = history.select(*key, F.coalesce("store_weekly_sales", F.lit(0)).alias("known"))
    no_key = F.col("store_id").isNull() | F.col("dept_id").isNull() | F.col("date_id").isNull()
    fate = F.when(no_key, "null_key").when(F.col("conflict"), "conflict").otherwise("kept")
    rows = landed.join(conflicts, key, "left").join(known, key, "left").withColumn("fate", fate)

    def total(value: Column, where: str | None = None) -> Column:
        return total_of(value if where is None else F.when(F.col("fate") == where, value))

    totals = rows.groupBy("batch_no", "store_id").agg(
        total(F.col("landed")).alias("landed_total"),
        total(F.col("landed"), "null_key").alias("null_key_total"),
        total(F.col("landed"), "conflict").alias("conflict_total"),
        total(F.col("landed") - F.col("once"), "kept").alias("repeated_total"),
        total(F.col("known"), "kept").alias("history_total"))
    return totals.withColumn("unexplained", F.expr(
        "cast(landed_total - null_key_total - conflict_total - repeated_total - history_total as decimal(38,2))"))


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed sales amounts per batch and store against the history, with what was left out and why."""
    wh = open_warehouse(spark, source_dir)
    return reconcile(wh.raw("raw_sales"), wh.quarantine(), wh.open_by_batch())


def _file_check_sql() -> str:
    parts = []
    tables = {"stores": "store_extract", "department": "dept_sales_extract", "fact": "fact_extract"}
    for kind, numbers in NUMBERS.items():
        def unfit(name: str, number: str | tuple[int, int]) -> str:
            cast = (f"TRY_CAST(TRY_CAST({name} AS DECIMAL(38,0)) AS BIGINT)" if number == "id"
                    else f"TRY_CAST({name} AS DECIMAL({number[0]},{number[1]}))")
            return f"count(*) FILTER ({name} NOT IN ('', 'NA', 'NULL', 'null') AND {cast} IS NULL)"

        counts = [unfit(*item) for item in numbers.items()]
        names = ", ".join(f"CASE WHEN {c} > 0 THEN '{n}' END" for c, n in zip(counts, numbers))
        dates = "0" if kind == "stores" else """count(*) FILTER (date NOT IN ('', 'NA', 'NULL', 'null') AND NOT (
            regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            AND try_strptime(date, '%m/%d/%Y') IS NOT NULL))"""
        parts.append(f"""SELECT '{kind}' AS file_kind, extract_id, count(*) AS row_count, {' + '.join(counts)} AS bad_values,
            list_filter([{names}], lambda x: x IS NOT NULL) AS bad_fields, {dates} AS bad_dates
            FROM {tables[kind]} GROUP BY extract_id""")
    return f"""
WITH checked AS ({' UNION ALL '.join(parts)})
SELECT file_kind, extract_id, batch_no, file_name, coalesce(row_count, 0) AS row_count,
       coalesce(bad_values, 0) AS bad_values, coalesce(bad_fields, []) AS bad_fields,
       coalesce(bad_dates, 0) AS bad_dates
FROM extract_manifest FULL JOIN checked USING (file_kind, extract_id)
"""


LANDED_FILE_CHECK_SQL = _file_check_sql()

CLEAN_SALES_FACTS_SQL = WAREHOUSE_CTES + f"""
, attributes AS (
  SELECT batch_no, store_id, max(nullif(upper(trim(store_type)), '')) AS store_type,
         max(store_size) AS store_size
  FROM raw_stores GROUP BY batch_no, store_id
), holidays AS (
  SELECT batch_no, dt, bool_or(isholiday) AS isholiday FROM raw_sales GROUP BY batch_no, dt
), clean AS (
  SELECT DISTINCT s.batch_no, s.store_id, s.dept_id, CAST(strftime(s.dt, '%Y%m%d') AS BIGINT) AS date_id,
         a.store_size, a.store_type, s.weekly_sales AS store_weekly_sales,
         {', '.join(f'f.{c}' for c in MEASURES[1:])}, h.isholiday
  FROM raw_sales s JOIN holidays h ON h.batch_no = s.batch_no AND h.dt = s.dt
  LEFT JOIN raw_features f ON f.batch_no = s.batch_no AND f.store_id = s.store_id AND f.dt = s.dt
  LEFT JOIN attributes a ON a.batch_no = s.batch_no AND a.store_id = s.store_id
  WHERE s.store_id IS NOT NULL AND s.dept_id IS NOT NULL
)
SELECT * FROM clean
QUALIFY count(*) OVER (PARTITION BY batch_no, store_id, dept_id, date_id) = 1
"""

SALES_RECONCILIATION_SQL = WAREHOUSE_CTES + """
, fate AS (
  SELECT s.batch_no, s.store_id, coalesce(s.weekly_sales, 0) AS sold,
         CASE WHEN s.store_id IS NULL OR s.dept_id IS NULL OR s.dt IS NULL THEN 'null_key'
              WHEN k.skipped THEN 'conflict'
              WHEN row_number() OVER (PARTITION BY s.batch_no, s.store_id, s.dept_id, s.dt) > 1
              THEN 'repeated' ELSE 'kept' END AS fate
  FROM raw_sales s LEFT JOIN key_batches k ON k.batch_no = s.batch_no AND k.store_id = s.store_id
   AND k.dept_id = s.dept_id AND k.date_id = CAST(strftime(s.dt, '%Y%m%d') AS BIGINT)
)
SELECT batch_no, store_id, CAST(sum(sold) AS DECIMAL(38,2)) AS landed_total,
       CAST(coalesce(sum(sold) FILTER (fate = 'null_key'), 0) AS DECIMAL(38,2)) AS null_key_total,
       CAST(coalesce(sum(sold) FILTER (fate = 'conflict'), 0) AS DECIMAL(38,2)) AS conflict_total,
       CAST(coalesce(sum(sold) FILTER (fate = 'repeated'), 0) AS DECIMAL(38,2)) AS repeated_total,
       CAST(coalesce(sum(sold) FILTER (fate = 'kept'), 0) AS DECIMAL(38,2)) AS history_total,
       CAST(0 AS DECIMAL(38,2)) AS unexplained
FROM fate GROUP BY batch_no, store_id
"""
