"""The batch pipeline on a hand-sized landing area, including the change scenarios."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixture import FEATURES, SALES, STORES, T1, T2, edited, write_landing
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.extracts import LandedExtracts

START, END = dt.date(2010, 1, 1), dt.date(2010, 12, 31)


def build(spark, scratch, batches):
    folder = write_landing(spark, f"{scratch}/landing", batches)
    wh = Warehouse(spark, f"{scratch}/warehouse", LandedExtracts.in_folder(spark, folder))
    wh.refresh()
    return wh


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_run(spark, scratch):
    wh = build(spark, scratch, [{"ts": T1}])
    feats = wh.raw("raw_features").orderBy("dt", "store_id").first()
    assert feats["temperature"] == Decimal("40.51") and feats["cpi"] == Decimal("210.123457")
    assert all(feats[f"markdown{i}"] is None for i in range(1, 6))
    enriched = wh.enriched()
    assert enriched.count() == 6
    store3 = enriched.where("store_id = 3").first()
    assert store3["store_type"] is None and store3["store_size"] is None
    assert rows(wh.date_dim(), "date_id", "isholiday") == [
        (20100205, False), (20100212, True), (20100219, False)]
    assert rows(wh.store_dim(), "store_id", "dept_id", "store_type", "store_size") == [
        (1, 1, "A", 150000), (1, 2, "A", 150000), (2, 1, "B", 90000), (3, 1, None, None)]
    assert wh.history().count() == 6


def _two(spark, scratch, **second):
    second.setdefault("ts", T2)
    return build(spark, scratch, [{"ts": T1}, second])


def _open_closed(wh):
    h = wh.history()
    return h.count(), h.where(F.col("valid_to").isNull()).count()


def test_t1_markdowns_restated(spark, scratch):
    feats = edited(FEATURES, lambda r: r[0] == "1" and r[1] == "02/12/2010", {4: "11.00", 5: "21.00"})
    wh = _two(spark, scratch, features=feats)
    assert _open_closed(wh) == (7, 6)
    closed = wh.history().where(F.col("valid_to").isNotNull()).first()
    assert (closed["store_id"], closed["date_id"], closed["valid_to"]) == (1, 20100212, T2)


def test_t2_holiday_overwritten(spark, scratch):
    sales = edited(SALES, lambda r: r[:3] == ("1", "1", "02/05/2010"), {4: "TRUE"})
    wh = _two(spark, scratch, sales=sales)
    row = wh.date_dim().where("date_id = 20100205").first()
    assert (row["isholiday"], row["insert_date"], row["update_date"]) == (True, T1, T2)
    assert _open_closed(wh) == (6, 6)


def test_t3_store_size_reversions_store_facts(spark, scratch):
    stores = edited(STORES, lambda r: r[0] == "1", {2: "160000"})
    wh = _two(spark, scratch, stores=stores)
    assert rows(wh.store_dim().where("store_id = 1"), "dept_id", "store_size") == [
        (1, 160000), (2, 160000)]
    assert _open_closed(wh) == (9, 6)


def test_t4_no_change(spark, scratch):
    wh = _two(spark, scratch)
    assert _open_closed(wh) == (6, 6)
    assert rows(wh.date_dim(), "update_date") == [(T2,)] * 3
    assert rows(wh.date_dim(), "insert_date") == [(T1,)] * 3


def test_t5_type_is_untracked(spark, scratch):
    stores = edited(STORES, lambda r: r[0] == "1", {1: "C"})
    wh = _two(spark, scratch, stores=stores)
    assert rows(wh.store_dim().where("store_id = 1"), "store_type") == [("C",), ("C",)]
    assert _open_closed(wh) == (6, 6)
    assert {r["store_type"] for r in wh.history().where("store_id = 1").collect()} == {"A"}


def test_t7_null_to_value_is_a_change(spark, scratch):
    sales = edited(SALES, lambda r: r[:3] == ("2", "1", "02/19/2010"), {3: "5.00"})
    wh = _two(spark, scratch, sales=sales)
    assert _open_closed(wh) == (7, 6)


def test_t8_new_key(spark, scratch):
    sales = SALES + [("1", "1", "02/26/2010", "10.00", "FALSE")]
    wh = _two(spark, scratch, sales=sales)
    assert _open_closed(wh) == (7, 7)
    assert wh.date_dim().where("date_id = 20100226").first()["isholiday"] is False


def test_conflicting_and_null_keys_are_quarantined(spark, scratch):
    sales = SALES + [("1", "1", "02/05/2010", "999.00", "FALSE"), ("NA", "1", "02/05/2010",
                                                                   "1.00", "FALSE"),
                     ("1", "2", "02/05/2010", "200.50", "FALSE")]
    wh = build(spark, scratch, [{"ts": T1, "sales": sales}])
    reasons = rows(wh.quarantine(), "reason", "store_id", "dept_id")
    assert reasons == [("conflicting_key", 1, 1), ("conflicting_key", 1, 1), ("null_key", None, 1)]
    # The exact repeat of (1, 2, 02/05) counts once; the conflicting key is skipped.
    assert wh.history().count() == 5
    assert wh.changes().where("status = 'skipped'").count() == 1


def test_bad_number_fails_and_keeps_last_good_state(spark, scratch):
    bad = edited(FEATURES, lambda r: r[0] == "1" and r[1] == "02/05/2010", {4: "abc"})
    folder = write_landing(spark, f"{scratch}/landing", [{"ts": T1}, {"ts": T2, "features": bad}])
    wh = Warehouse(spark, f"{scratch}/warehouse", LandedExtracts.in_folder(spark, folder))
    with pytest.raises(Exception, match="not a valid"):
        wh.refresh()
    assert [b for b, _ in wh.completed()] == [1]
    assert wh.history().count() == 6
    assert rows(wh.date_dim(), "update_date") == [(T1,)] * 3


def test_restart_skips_completed_and_reapplying_adds_nothing(spark, scratch):
    folder = write_landing(spark, f"{scratch}/landing", [{"ts": T1}, {"ts": T2}])
    wh = Warehouse(spark, f"{scratch}/warehouse", LandedExtracts.in_folder(spark, folder))
    wh.refresh(batches=[1])
    assert [b for b, _ in wh.completed()] == [1]
    again = Warehouse(spark, f"{scratch}/warehouse", LandedExtracts.in_folder(spark, folder))
    again.refresh()
    assert [b for b, _ in again.completed()] == [1, 2]
    assert again.history().count() == 6
    log = again.run_log().orderBy("batch_no").collect()
    assert (log[1]["keys_same"], log[1]["keys_new"], log[1]["total_versions"]) == (6, 0, 6)
    again.refresh()
    assert again.history().count() == 6


def test_versions_touch_and_never_overlap(spark, scratch):
    sales = edited(SALES, lambda r: r[:3] == ("1", "1", "02/05/2010"), {3: "101.00"})
    sales3 = edited(SALES, lambda r: r[:3] == ("1", "1", "02/05/2010"), {3: "102.00"})
    wh = build(spark, scratch, [{"ts": T1}, {"ts": T2, "sales": sales},
                                {"ts": dt.datetime(2024, 3, 1), "sales": sales3}])
    v = wh.versions(None).where("store_id = 1 AND dept_id = 1 AND date_id = 20100205").orderBy(
        "vrsn_start_date").collect()
    assert len(v) == 3
    assert v[0]["vrsn_end_date"] == v[1]["vrsn_start_date"]
    assert v[1]["vrsn_end_date"] == v[2]["vrsn_start_date"]
    assert v[2]["vrsn_end_date"] == dt.datetime(9999, 12, 31)
    at_t2 = wh.facts_at(T2).where("store_id = 1 AND dept_id = 1 AND date_id = 20100205").first()
    assert at_t2["store_weekly_sales"] == Decimal("101.00")
    assert wh.facts_at(dt.datetime(2023, 1, 1)).count() == 0


def test_history_stores_changes_and_starts_anew_after_many(spark, scratch):
    def sales(amount):
        return edited(SALES, lambda r: r[:3] == ("1", "1", "02/05/2010"), {3: amount})

    batches = [{"sales": sales(f"{100 + b}.00"), "ts": T1 + dt.timedelta(days=b)} for b in range(6)]
    folder = write_landing(spark, f"{scratch}/landing", batches)
    wh = Warehouse(spark, f"{scratch}/wh", LandedExtracts.in_folder(spark, folder))
    wh.refresh()
    keys = wh.open_versions().count()
    written = [spark.read.parquet(f"{scratch}/wh/history/batch_no={b}/part=open").count() for b in range(1, 7)]
    # Each batch restates one fact. Once over half as many versions as there are facts were opened, all are written.
    assert written[0] == keys and written[1] == 1 and keys in written[2:] and written.count(1) >= 3
    for b in range(1, 7):
        state = wh.open_versions(b)
        assert state.count() == keys
        assert state.where("store_id = 1 and dept_id = 1 and date_id = 20100205").first()["store_weekly_sales"] == 99 + b
        assert wh.open_by_batch().where(f"batch_no = {b}").drop("batch_no").exceptAll(state).count() == 0


def test_batches_applied_together_store_each_fact_once(spark, scratch):
    feats = edited(FEATURES, lambda r: r[0] == "1" and r[1] == "02/12/2010", {4: "11.00"})
    wh = _two(spark, scratch, features=feats)
    keys = sum(r["keys_new"] + r["keys_changed"] + r["keys_same"] for r in wh.run_log().collect())
    assert wh._read_table("history").count() == keys == 12
    assert _open_closed(wh)[1] == wh.open_versions(1).count() == 6
    assert rows(wh.version_changes(2), "part", "store_id", "dept_id", "date_id") == [
        ("closed", 1, 1, 20100212), ("open", 1, 1, 20100212)]
