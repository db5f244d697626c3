"""Jobs without a fixed SQL answer, checked against brute force or held-out data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import landing_reports, reports
from tillroll.plans.context import open_warehouse
from tillroll.plans.pipeline_jobs import current_facts_of


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return current_facts_of(open_warehouse(spark, small_dir))


def test_quantile_ranks_within_tolerance(spark, small_dir, current):
    got = reports.approx_sales_quantiles(spark, small_dir).collect()
    values = {}
    for r in current.where(F.col("store_weekly_sales").isNotNull()).select(
            "dept_id", "store_weekly_sales").collect():
        values.setdefault(r["dept_id"], []).append(r["store_weekly_sales"])
    assert {r["dept_id"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["dept_id"]])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks, (r["dept_id"], name)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, small_dir):
    wh = open_warehouse(spark, small_dir)
    sales = wh.raw("raw_sales")
    exact = {
        r["batch_no"]: r for r in sales.groupBy("batch_no").agg(
            F.count_distinct("store_id").alias("stores"),
            F.count_distinct("store_id", "dept_id").alias("pairs"),
            F.count_distinct("store_id", "dept_id", "dt").alias("keys"),
        ).collect()
    }
    for r in landing_reports.approx_distinct_counts(spark, small_dir).collect():
        for c in ("stores", "pairs", "keys"):
            e = exact[r["batch_no"]][c]
            assert abs(r[c] - e) <= 0.05 * e
