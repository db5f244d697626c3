"""tillroll: weekly retail sales analytics on Spark.

Landed store, department-sales and economic-feature extracts are typed, joined into a wide sales
table, folded into overwrite-in-place dimensions and a fully versioned sales history, and served
as point-in-time dashboard slices, KPIs, trends and reports. Everything is expressed with the
DataFrame API so Catalyst plans it and the cluster runs it.
"""

__all__ = ["schemas"]
