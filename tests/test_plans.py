"""Physical plan checks: no Python UDFs, no Cartesian products, filters reach the scan."""

import datetime as dt

from tillroll.operators.enrich import enrich, sales_facts
from tillroll.operators.scd import scd2_steps
from tillroll.plans import reports
from tillroll.plans.context import open_warehouse
from tillroll.plans.warehouse import FEW_KEYS, ts_literal
from tillroll.schemas import CARRIED, FACT_KEY, TRACKED
from tillroll.session import open_files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    for job in (reports.store_performance, reports.economic_correlation, reports.sales_rollup,
                reports.rolling_four_weeks):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_of_all_batches_shuffles_the_sales_once(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    facts = sales_facts(*[wh.raw(f"raw_{t}") for t in ("sales", "features", "stores")], tasks=4)
    facts = facts.withColumn("run_ts", ts_literal(dt.datetime(2024, 1, 1)))
    plan = _plan(scd2_steps(None, facts, FACT_KEY, TRACKED, CARRIED, 4))
    # What follows in a subquery only prunes the store rows, and only if Spark can reuse a join for it.
    plan = plan.split("SubqueryAdaptiveBroadcast")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_NUM" in line for line in shuffles) == 2, "sales and features, by store week"
    assert not [line for line in shuffles if "dept_id" in line], "sales facts are not dealt out again"


def test_wide_table_joins_without_sorting(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    raw = [wh.raw(f"raw_{t}") for t in ("sales", "features", "stores")]
    plan = _plan(enrich(*raw, wh.run_log().select("batch_no", "run_ts"), tasks=4))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_quarantine_shuffles_no_sales_for_few_skipped_keys(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    sales, status = wh.raw("raw_sales"), wh._read_part("history", 1).where("part = 'status'")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in _plan(wh._quarantine(sales, status, 10))
        assert "hashpartitioning" in _plan(wh._quarantine(sales, status, FEW_KEYS + 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_tasks_with_several_open_files_do_not_sort_by_partition(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.sql(f"CREATE TABLE parts_written (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{scratch}'")
    insert = "EXPLAIN INSERT INTO parts_written SELECT id, id % 3 FROM range(100)"
    try:
        assert "Sort [" in spark.sql(insert).first()[0]
        with open_files(spark, 5):
            assert "Sort [" not in spark.sql(insert).first()[0]
        assert spark.conf.get(setting) == before
    finally:
        spark.sql("DROP TABLE parts_written")
