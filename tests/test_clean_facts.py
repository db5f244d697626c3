"""File checks, reconciliation, and withdrawn batches on hand-sized landings made up for the tests."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.fixture import SALES, T1, T2, edited, write_landing
from tillroll.operators.loads import type_sales
from tillroll.plans.clean_facts import check_files, reconcile
from tillroll.plans.warehouse import Warehouse
from tillroll.plans.week_totals import periods_of, update_week_totals
from tillroll.plans.withdrawal import withdraw_batch
from tillroll.sources.extracts import LandedExtracts

RESTATED = edited(SALES, lambda r: r[:3] == ("1", "1", "02/05/2010"), {3: "101.00"})


def _landed(spark, folder, *sales):
    batches = [{"ts": ts, "sales": rows} for ts, rows in zip((T1, T2, T2.replace(month=3)), sales)]
    return LandedExtracts.in_folder(spark, write_landing(spark, folder, batches))


def _warehouse(spark, scratch, *sales):
    wh = Warehouse(spark, f"{scratch}/warehouse", _landed(spark, f"{scratch}/landed", *sales))
    wh.refresh()
    return wh


def _versions(wh):
    return sorted(map(str, wh.history().collect()))


def test_file_check_names_what_a_load_fails_on(spark, scratch):
    bad = [*SALES, ("1", "one", "02/05/2010", "12,50", "TRUE"), ("x", "2", "2010-02-05", "NA", "TRUE")]
    landed = _landed(spark, scratch, SALES, bad)
    files = {r["extract_id"]: r for r in check_files(landed).collect()}
    assert len(files) == 6
    assert (files[102]["bad_values"], files[102]["bad_fields"], files[102]["row_count"]) == (0, [], 6)
    row = files[202]
    assert (row["bad_values"], row["bad_fields"]) == (3, ["store", "dept", "weekly_sales"])
    assert (row["bad_dates"], row["batch_no"], row["row_count"]) == (1, 2, 8)
    manifest = landed.manifest()
    type_sales(landed.text("department"), manifest.where("batch_no = 1")).collect()
    with pytest.raises(PySparkException):
        type_sales(landed.text("department"), manifest).collect()


def test_file_without_manifest_row_and_empty_file_are_listed(spark, scratch):
    landed = _landed(spark, scratch, SALES)
    landed.manifest = lambda: spark.createDataFrame(
        [(7, 1, "fact", "empty.csv")], "extract_id long, batch_no long, file_kind string, file_name string")
    files = {r["extract_id"]: r for r in check_files(landed).collect()}
    assert set(files) == {7, 101, 102, 103}
    assert (files[7]["row_count"], files[7]["bad_fields"]) == (0, [])
    assert files[102]["file_name"] is None and files[102]["row_count"] == 6


def test_reconciliation_shows_lost_and_altered_amounts(spark, scratch):
    wh = _warehouse(spark, scratch, [*SALES, SALES[0], ("1", None, "02/05/2010", "5.00", "TRUE")])
    history = wh.open_by_batch()

    def unexplained(versions):
        rows = reconcile(wh.raw("raw_sales"), wh.quarantine(), versions).collect()
        return {r["store_id"]: str(r["unexplained"]) for r in rows}

    assert unexplained(history) == {1: "0.00", 2: "0.00", 3: "0.00"}
    assert unexplained(history.where("store_id <> 3")) == {1: "0.00", 2: "0.00", 3: "50.00"}
    altered = history.withColumn("store_weekly_sales", F.expr(
        "cast(store_weekly_sales + if(store_id = 2, 1, 0) as decimal(18,2))"))
    assert unexplained(altered) == {1: "0.00", 2: "-1.00", 3: "0.00"}


def test_withdrawn_batch_leaves_no_trace(spark, scratch):
    wh = _warehouse(spark, scratch, SALES, RESTATED, SALES)
    before = _versions(wh)
    restored = withdraw_batch(wh, 2)
    # Changed by batch 2 and changed back by batch 3: one version stays of each fact.
    assert restored.history().count() == len(SALES)
    assert restored.history().where("valid_to is not null").isEmpty()
    assert restored.date_dim().count() == wh.date_dim().count()
    assert [b for b, _ in restored.completed()] == [1, 3]
    assert _versions(wh) == before
    assert _versions(withdraw_batch(wh, 9)) == before
    last = withdraw_batch(wh, 3)
    assert [b for b, _ in last.completed()] == [1, 2] and last.history().count() == len(SALES) + 1
    first = withdraw_batch(wh, 1)
    assert first.history().agg(F.min("valid_from")).first()[0] == T2


def test_week_totals_follow_new_batches(spark, scratch):
    landed = _landed(spark, f"{scratch}/landed", SALES, RESTATED)
    wh = Warehouse(spark, f"{scratch}/warehouse", landed)
    for batches, totals in ([[1], ["300.50"]], [[1, 2], ["300.50", "301.50"]]):
        wh.refresh(batches)
        rows = periods_of(spark.read.parquet(update_week_totals(wh))).where(
            "store_id = 1 and date_id = 20100205").orderBy("valid_from").collect()
        assert [str(r["total_sales"]) for r in rows] == totals
        assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]
