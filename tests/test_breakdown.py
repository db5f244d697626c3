"""Breaking the dashboard slice down by chosen columns, against plain counting."""

import collections
import datetime as dt
import itertools

import pytest

from tillroll.operators import star

D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
COLUMNS = "sales_date date, isholiday boolean, store_type string, store_id long, dept_id long, store_weekly_sales decimal(18,2)"
# Made-up slice rows: missing types and sales, types that differ in case, a store of two types.
ROWS = [(D1, True, "A", 1, 7, 10.25), (D1, True, "a", 1, 8, None), (D2, False, "A", 1, 7, -3.5), (D2, False, None, 2, 7, 4.0),
        (D2, False, None, 2, 7, 4.0), (D1, True, "A", 3, 9, None), (D2, None, "B ", 3, 7, 1.0)]


def figures(rows):
    sales = [r[5] for r in rows if r[5] is not None]
    return (len(rows), sum(sales), sum(sales) / len(sales) if sales else None, len({r[3] for r in rows}), len({r[4] for r in rows}))


def expected(dims):
    groups = collections.defaultdict(list)
    for row in ROWS:
        groups[tuple(row[star.DIMENSIONS.index(d)] for d in dims)].append(row)
    return {key: figures(rows) for key, rows in groups.items()}


@pytest.fixture(scope="module")
def rows(spark):
    from decimal import Decimal

    return spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(str(r[5]))) for r in ROWS], COLUMNS)


def found(df, n, extra=0):
    return {tuple(r[:n]): tuple(float(x) if i == 1 else x for i, x in enumerate(r[n:len(r) - extra])) for r in df.collect()}


@pytest.mark.parametrize("dims", [c for n in range(4) for c in itertools.combinations(star.DIMENSIONS, n)] + [("dept_id", "store_type")])
def test_groups_by_any_columns(rows, dims):
    assert found(star.slice_breakdown(rows, dims + dims[:1]), len(dims)) == expected(dims)


def test_subtotals_down_to_the_grand_total(rows):
    dims = ["store_type", "store_id"]
    out = star.slice_breakdown(rows, dims, subtotals=True)
    for n in range(3):
        part = out.where(f"grouped_by = {n}").drop(*dims[n:])
        assert found(part, n, extra=1) == expected(dims[:n])
    assert out.where("grouped_by not in (0, 1, 2)").count() == 0
    assert star.slice_breakdown(rows, [], subtotals=True).first()["grouped_by"] == 0


def test_empty_slice_and_unknown_columns(rows):
    assert star.slice_breakdown(rows.limit(0)).count() == 0
    assert tuple(star.slice_breakdown(rows.limit(0), []).first()) == (0, 0, None, 0, 0)
    with pytest.raises(ValueError, match="cpi"):
        star.slice_breakdown(rows, ["store_id", "cpi"])
