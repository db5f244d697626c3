import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    business_key, date_key, json_ids, key_date, null_tokens, strict_flag, to_fixed, to_id, us_date,
)


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_are_exact(spark):
    got = _one(spark, ["", "NA", "NULL", "null", "Na", " NA", "x", None], null_tokens)
    assert got == [None, None, None, None, "Na", " NA", "x", None]


def test_fixed_point_rounds_half_away_from_zero(spark):
    got = _one(spark, ["1.005", "-25.255", "178.6203670", "3", None], lambda c: to_fixed(c, 18, 2))
    assert got == [Decimal("1.01"), Decimal("-25.26"), Decimal("178.62"), Decimal("3.00"), None]


def test_ids_round_to_integers(spark):
    assert _one(spark, ["12.0", "1.5", "7", None], to_id) == [12, 2, 7, None]


@pytest.mark.parametrize("bad", ["abc", "123456789.00"])
def test_bad_number_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string").select(to_fixed(F.col("s"), 10, 2))
    with pytest.raises(Exception, match="not a valid"):
        df.collect()


def test_us_dates(spark):
    got = _one(spark, ["1/1/2021", "02/05/2010", "08/33/2021", "2022-03-04", "2/29/2021",
                       "1/1/21", None], us_date)
    assert got == [dt.date(2021, 1, 1), dt.date(2010, 2, 5), None, None, None, None, None]


def test_strict_flag(spark):
    got = _one(spark, ["TRUE", "true", "1", "FALSE", None], strict_flag)
    assert got == [True, False, False, False, False]


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2010, 2, 5),), (None,)], "d date")
    rows = df.select(date_key("d").alias("k")).select("k", key_date("k").alias("d")).collect()
    assert rows[0]["k"] == 20100205 and rows[0]["d"] == dt.date(2010, 2, 5)
    assert rows[1]["k"] is None and rows[1]["d"] is None


def test_business_key_null_when_any_part_null(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "a int, b int, c int")
    assert [r[0] for r in df.select(business_key("a", "b", "c")).collect()] == ["1-2-3", None]


def test_json_ids(spark):
    got = _one(spark, ["[1, 2, 2]", "[]", "[7]"], json_ids)
    assert [sorted(x) for x in got] == [[1, 2], [], [7]]
