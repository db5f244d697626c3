"""Every job with a SQL statement of its result agrees with it on DuckDB over the same tables.

The statements compute the warehouse independently (one window pass over all batches instead
of the batch-by-batch pipeline). They run on the smallest scale and on the odd tables, which
hold NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from tests.sqlcheck import assert_same


def test_a_total_that_is_a_cent_off_is_noticed(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    total = spark.sql("SELECT CAST(10000000.01 AS DECIMAL(18, 2)) AS total")
    assert_same(total, source, "SELECT CAST(10000000.01 AS DECIMAL(18, 2)) AS total")
    with pytest.raises(AssertionError, match="1 rows differ"):
        assert_same(total, source, "SELECT CAST(10000000.00 AS DECIMAL(18, 2)) AS total")
