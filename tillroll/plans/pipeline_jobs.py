"""Jobs over the batch refresh pipeline: raw loads, the wide table, dimensions and history.

Every job takes the folder holding the landed extract tables and returns a DataFrame. Jobs that
read pipeline state first bring the warehouse up to date (completed batches are skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.enrich import enrich
from tillroll.operators.loads import type_features, type_sales, type_stores
from tillroll.plans.context import open_warehouse
from tillroll.plans.warehouse_sql import WAREHOUSE_CTES
from tillroll.plans.warehouse import RUN_COLUMNS
from tillroll.schemas import ENRICHED_COLUMNS, FACT_KEY, MEASURES
from tillroll.sources.extracts import LandedExtracts, run_times
from tillroll.sources.tables import read_table, replace_table

_TYPERS = {"sales": (type_sales, "department"), "stores": (type_stores, "stores"),
           "features": (type_features, "fact")}


def full_reload(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Type every landed row of every batch into one raw table and replace its stored copy.

    The new copy is published only after it is completely written, so a number field that is not
    a number fails the job and leaves the previous copy in place.
    """
    typer, kind = _TYPERS[table]
    landed = LandedExtracts.in_folder(spark, source_dir)
    typed = typer(landed.text(kind), landed.manifest())
    root = f"{open_warehouse(spark, source_dir, refresh=False).location}/reloads/{table}"
    replace_table(typed, root)
    return read_table(spark, root)


def load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed weekly department-sales row of every batch, typed; replaces the stored copy."""
    return full_reload(spark, source_dir, "sales")


def load_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed store-attribute row of every batch, typed; replaces the stored copy."""
    return full_reload(spark, source_dir, "stores")


def load_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed weekly economic-feature row of every batch, typed; replaces the stored copy."""
    return full_reload(spark, source_dir, "features")


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales table of every applied batch."""
    return open_warehouse(spark, source_dir).enriched().select(*ENRICHED_COLUMNS)


def date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension after every batch: holiday flag per date, insert and update instants."""
    return open_warehouse(spark, source_dir).date_dim()


def store_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store and department dimension after every batch: greatest type and size per pair."""
    return open_warehouse(spark, source_dir).store_dim()


def sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every weekly store-department sales fact."""
    return open_warehouse(spark, source_dir).history()


def sales_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history as a published view with version start and end (year 9999 if open)."""
    return open_warehouse(spark, source_dir).versions("sales_versions")


def batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every landed batch end to end and report the per-batch counts."""
    return open_warehouse(spark, source_dir).run_log().select(*RUN_COLUMNS).orderBy("batch_no")


def scd2_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key of each batch classified against the open versions before it."""
    return open_warehouse(spark, source_dir).changes()


def rejected_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows kept out of the history (NULL key or conflicting key)."""
    return open_warehouse(spark, source_dir).quarantine().select(
        "batch_no", "extract_id", "store_id", "dept_id", "dt", "weekly_sales", "reason"
    )


def current_facts_of(wh, dated: bool = True) -> DataFrame:
    """Open versions with the date attributes of the final date dimension.

    With ``dated=False`` the date columns are left out and so is the join that provides them
    (Spark keeps an unused left join), for reports that never look at dates.
    """
    facts = wh.open_versions().select(*FACT_KEY, "store_size", *MEASURES, "valid_from")
    if not dated:
        return facts
    d = wh.date_dim().select("date_id", "date", "isholiday")
    # The date dimension is bounded (see schemas.DATE_DIM_MAX_ROWS): broadcast it.
    return facts.join(F.broadcast(d), "date_id", "left").select(
        *FACT_KEY, "store_size", *MEASURES, "valid_from", "date", "isholiday"
    )


def current_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every sales key with its date and holiday flag."""
    return current_facts_of(open_warehouse(spark, source_dir))


def facts_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts current at each batch's run instant.

    Versions only change at run instants, so the facts current at batch b's instant are the
    open versions written by batch b: one partition read per batch, no interval filter.
    """
    wh = open_warehouse(spark, source_dir)
    runs = F.broadcast(wh.run_log().select("batch_no", F.col("run_ts").alias("as_of")))
    return wh.open_by_batch().join(runs, "batch_no").select(
        "as_of", "batch_no", "store_id", "dept_id", "date_id", "store_weekly_sales",
        F.col("valid_from").alias("vrsn_start_date"),
    )




# SQL statements of the results above; the tests run them on DuckDB and compare them with the jobs.

_MEASURES_SQL = ", ".join(MEASURES)

LOAD_SALES_SQL = WAREHOUSE_CTES + """
SELECT batch_no, extract_id, store_id, dept_id, dt, weekly_sales, isholiday FROM raw_sales
"""
LOAD_STORES_SQL = WAREHOUSE_CTES + """
SELECT batch_no, extract_id, store_id, store_type, store_size FROM raw_stores
"""
LOAD_FEATURES_SQL = WAREHOUSE_CTES + """
SELECT batch_no, extract_id, store_id, dt, temperature, fuel_price, markdown1, markdown2,
       markdown3, markdown4, markdown5, cpi, unemployment, isholiday
FROM raw_features
"""
SALES_ENRICHED_SQL = WAREHOUSE_CTES + f"""
SELECT batch_no, store_id, dept_id, date_id, store_size, store_type, {_MEASURES_SQL}, isholiday,
       'EST' AS time_zone, 'STORE_EXTRACTS' AS source_sys_name, 'STANDARD' AS instnc_st_nm,
       'load-' || batch_no || '-' || strftime(insert_dts, '%Y%m%dT%H%M%S.%f') AS process_id,
       'TRANSFORM_FACT_LOAD' AS process_name, insert_dts, update_dts
FROM enriched
"""
DATE_DIM_SQL = WAREHOUSE_CTES + """
SELECT date_id, date, isholiday, insert_date, update_date FROM date_dim
"""
STORE_DIM_SQL = WAREHOUSE_CTES + """
SELECT store_id, dept_id, store_type, store_size, insert_date, update_date FROM store_dim
"""
SALES_HISTORY_SQL = WAREHOUSE_CTES + f"""
SELECT store_id, dept_id, date_id, store_size, {_MEASURES_SQL}, store_type, isholiday,
       insert_dts, update_dts, valid_from, valid_to,
       md5(concat_ws('|', concat_ws('-', store_id, dept_id, date_id),
                     strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id
FROM history
"""
SALES_VERSIONS_SQL = WAREHOUSE_CTES + f"""
SELECT store_id, dept_id, date_id, store_size, {_MEASURES_SQL}, insert_dts, update_dts,
       valid_from AS vrsn_start_date,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS vrsn_end_date
FROM history
"""
BATCH_REFRESH_SQL = WAREHOUSE_CTES + """
SELECT r.batch_no, r.run_ts,
       (SELECT count(*) FROM raw_sales s WHERE s.batch_no = r.batch_no) AS sales_rows,
       (SELECT count(*) FROM enriched e WHERE e.batch_no = r.batch_no) AS enriched_rows,
       (SELECT count(*) FROM changes c WHERE c.batch_no = r.batch_no AND status = 'new') AS keys_new,
       (SELECT count(*) FROM changes c WHERE c.batch_no = r.batch_no AND status = 'changed')
         AS keys_changed,
       (SELECT count(*) FROM changes c WHERE c.batch_no = r.batch_no AND status = 'same') AS keys_same,
       (SELECT count(*) FROM changes c WHERE c.batch_no = r.batch_no AND status = 'absent')
         AS keys_absent,
       (SELECT count(*) FROM changes c WHERE c.batch_no = r.batch_no AND status = 'skipped')
         AS keys_skipped,
       (SELECT count(*) FROM history h WHERE h.open_batch <= r.batch_no
          AND (h.close_batch IS NULL OR h.close_batch > r.batch_no)) AS open_versions,
       (SELECT count(*) FROM history h WHERE h.open_batch <= r.batch_no) AS total_versions,
       (SELECT count(DISTINCT date_id) FROM date_attrs a WHERE a.batch_no <= r.batch_no) AS dates,
       (SELECT count(*) FROM (SELECT DISTINCT store_id, dept_id FROM store_attrs a
          WHERE a.batch_no <= r.batch_no)) AS store_dept_pairs
FROM runs r
"""
SCD2_CHANGES_SQL = WAREHOUSE_CTES + """
SELECT batch_no, store_id, dept_id, date_id, status FROM changes
"""
REJECTED_SALES_ROWS_SQL = WAREHOUSE_CTES + """
SELECT batch_no, extract_id, store_id, dept_id, dt, weekly_sales, 'null_key' AS reason
FROM raw_sales WHERE store_id IS NULL OR dept_id IS NULL OR dt IS NULL
UNION ALL
SELECT s.batch_no, s.extract_id, s.store_id, s.dept_id, s.dt, s.weekly_sales, 'conflicting_key'
FROM raw_sales s JOIN key_batches k
  ON k.batch_no = s.batch_no AND k.store_id = s.store_id AND k.dept_id = s.dept_id
 AND k.date_id = CAST(strftime(s.dt, '%Y%m%d') AS BIGINT)
WHERE k.skipped
"""
CURRENT_FACTS_SQL = WAREHOUSE_CTES + """
SELECT * FROM current
"""
FACTS_AS_OF_SQL = WAREHOUSE_CTES + """
SELECT r.run_ts AS as_of, r.batch_no, h.store_id, h.dept_id, h.date_id, h.store_weekly_sales,
       h.valid_from AS vrsn_start_date
FROM runs r JOIN history h
  ON h.valid_from <= r.run_ts AND (h.valid_to IS NULL OR h.valid_to > r.run_ts)
"""
