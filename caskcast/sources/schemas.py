"""Declared schemas of the raw inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

INVOICE_LINES = T.StructType([
    T.StructField("invoice_line_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_number", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("item_number", T.LongType()),
    T.StructField("item_description", T.StringType()),
    T.StructField("bottle_volume_ml", T.IntegerType()),
    T.StructField("state_bottle_retail", MONEY),
    T.StructField("bottles_sold", T.LongType()),
    T.StructField("sale_dollars", MONEY),
    T.StructField("volume_sold_liters", MONEY),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STORE_DIRECTORY = T.StructType([
    T.StructField("store_number", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

NAME_EXCLUSIONS = T.StructType([
    T.StructField("store_number", T.StringType()),
    T.StructField("raw_store_name", T.StringType()),
    T.StructField("noted_on", T.DateType()),
    T.StructField("note", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("is_observed", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_number", T.LongType()),
    T.StructField("item_description", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("pack", T.IntegerType()),
    T.StructField("bottle_volume_ml", T.IntegerType()),
    T.StructField("state_bottle_cost", MONEY),
    T.StructField("state_bottle_retail", MONEY),
])

RAW_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "store_directory": STORE_DIRECTORY,
    "name_exclusions": NAME_EXCLUSIONS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "products": PRODUCTS,
}

# The nine modelling columns kept by staging.
STAGED_COLUMNS = [
    "date", "store_number", "store_name", "city", "county", "category_name",
    "bottles_sold", "sale_dollars", "volume_sold_liters",
]

SERIES_KEYS = ["store_number", "category_name"]
