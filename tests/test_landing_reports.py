"""Reports on landed extracts need only the extracts that they describe."""

import os

from tillroll.plans import landing_reports


def test_reports_run_where_other_extracts_are_missing(spark, small_dir, scratch):
    needs = {
        "fact_extract": [landing_reports.features_weekly_summary],
        "store_extract": [landing_reports.store_attribute_changes],
        "dept_sales_extract": [landing_reports.sales_dedup, landing_reports.holiday_disagreement,
                               landing_reports.approx_distinct_counts],
    }
    for extract, reports in needs.items():
        for table in (extract, "extract_manifest"):
            spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).write.parquet(
                f"{scratch}/{extract}/{table}.parquet")
        for report in reports:
            alone, beside_others = report(spark, f"{scratch}/{extract}"), report(spark, small_dir)
            assert alone.columns == beside_others.columns
            assert sorted(map(str, alone.collect())) == sorted(map(str, beside_others.collect())), report.__name__
