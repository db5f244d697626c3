"""Fixed schemas, column lists and labels shared by the whole package."""

from __future__ import annotations

# Texts that mean "no value" in every landed field.
NULL_TOKENS = ("", "NA", "NULL", "null")

# Landed field layouts by file kind, in file order (the header line is ignored).
STORE_FIELDS = ("store", "type", "size")
SALES_FIELDS = ("store", "dept", "date", "weekly_sales", "is_holiday")
FEATURE_FIELDS = (
    "store", "date", "temperature", "fuel_price",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
    "cpi", "unemployment", "is_holiday",
)
FIELDS_BY_KIND = {"stores": STORE_FIELDS, "department": SALES_FIELDS, "fact": FEATURE_FIELDS}
MAX_FIELDS = max(len(f) for f in FIELDS_BY_KIND.values())

# Economic measures of a sales fact, with their fixed-point types, in wide-table order.
MEASURE_TYPES = (
    ("store_weekly_sales", "decimal(18,2)"),
    ("fuel_price", "decimal(10,3)"),
    ("temperature", "decimal(10,2)"),
    ("unemployment", "decimal(10,3)"),
    ("cpi", "decimal(12,6)"),
    ("markdown1", "decimal(10,2)"),
    ("markdown2", "decimal(10,2)"),
    ("markdown3", "decimal(10,2)"),
    ("markdown4", "decimal(10,2)"),
    ("markdown5", "decimal(10,2)"),
)
MEASURES = tuple(name for name, _ in MEASURE_TYPES)
MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
ECONOMIC_FACTORS = ("temperature", "fuel_price", "cpi", "unemployment") + MARKDOWNS

# Business key of a weekly sales fact.
FACT_KEY = ("store_id", "dept_id", "date_id")
# Columns whose change opens a new version of a fact (store size and the ten measures).
TRACKED = ("store_size",) + MEASURES
# Columns kept on a version but never compared.
CARRIED = ("store_type", "isholiday")
# Columns compared when deciding whether a batch reports one fact twice with different values.
FACT_VALUES = ("store_size", "store_type") + MEASURES + ("isholiday",)

# Audit labels stamped on the wide table.
AUDIT_LABELS = {
    "time_zone": "EST",
    "source_sys_name": "STORE_EXTRACTS",
    "instnc_st_nm": "STANDARD",
    "process_name": "TRANSFORM_FACT_LOAD",
}

# End instant shown for a version that is still current.
OPEN_END = "9999-12-31 00:00:00"

# Dashboard holiday labels and the flag each selects; any other label selects every date.
HOLIDAY_LABELS = {"Holiday Only": True, "Non-Holiday Only": False}

ENRICHED_COLUMNS = (
    ("batch_no", "store_id", "dept_id", "date_id", "store_size", "store_type")
    + MEASURES
    + ("isholiday", "time_zone", "source_sys_name", "instnc_st_nm", "process_id",
       "process_name", "insert_dts", "update_dts")
)
HISTORY_COLUMNS = (
    FACT_KEY + TRACKED + CARRIED
    + ("insert_dts", "update_dts", "valid_from", "valid_to", "scd_id")
)
VERSION_VIEW_COLUMNS = (
    FACT_KEY + TRACKED + ("insert_dts", "update_dts", "vrsn_start_date", "vrsn_end_date")
)
SLICE_COLUMNS = ("sales_date", "isholiday", "store_type", "store_id", "dept_id") + MEASURES

# The date dimension holds one row per distinct parsed date. Dates only parse from
# month/day/four-digit-year text, so it can never exceed one row per day of years 0000-9999
# (about 3.7 million narrow rows) and in practice holds the weeks of the sales span. This proven
# bound is why the date dimension is broadcast.
DATE_DIM_MAX_ROWS = 10000 * 366
