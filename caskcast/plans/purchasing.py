"""From forecast sales to the bottles and cases that each store will need.

A series' forecast is shared out over its items by their part of last year's
sales, and turned into bottles by the price each store paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import DateLike, date_lit
from caskcast.functions.text import normalise_name
from caskcast.operators.relational import latest_versions
from caskcast.sources.schemas import SERIES_KEYS

MIX_START, MIX_END = "2024-01-08", "2025-01-05"
# A case more than this part full is bought whole; less is rounding error.
SPARE = 0.000001


def forecast_totals(published: DataFrame) -> DataFrame:
    """Each series' published sales over all its weeks, at least 0."""
    return published.groupBy(*SERIES_KEYS).agg(F.greatest(F.sum("predicted_sales"), F.lit(0.0)).alias("forecast_sales"))


def item_mix(lines: DataFrame, start: DateLike = MIX_START, end: DateLike = MIX_END) -> DataFrame:
    """Each item's ``share`` of its series' sales and its mean ``bottle_price``, from current lines with sales."""
    current = latest_versions(lines.select("invoice_line_id", "loaded_at", "date", "store_number", "category_name",
                                           "item_number", "sale_dollars", "bottles_sold"))
    items = (current.where(F.col("date").between(date_lit(start), date_lit(end)))
             .where("sale_dollars > 0 AND bottles_sold > 0 AND store_number IS NOT NULL AND category_name IS NOT NULL")
             .withColumn("category_name", normalise_name("category_name"))
             .groupBy(*SERIES_KEYS, "item_number")
             .agg(F.sum("sale_dollars").alias("dollars"), F.sum("bottles_sold").alias("bottles")))
    # A series has at most one row per item here, so its window is as small as the catalog.
    whole = F.sum("dollars").over(Window.partitionBy(*SERIES_KEYS)).cast("double")
    dollars = F.col("dollars").cast("double")
    return items.select(*SERIES_KEYS, "item_number", (dollars / whole).alias("share"),
                        (dollars / F.col("bottles")).alias("bottle_price"))


def purchase_plan(totals: DataFrame, mix: DataFrame, products: DataFrame) -> DataFrame:
    """Bottles and full cases per series and item; ``cases`` is null where the catalog has no pack size."""
    packs = products.where("pack >= 1").select("item_number", "pack")
    bottles = F.col("forecast_sales") * F.col("share") / F.col("bottle_price")
    return (totals.join(mix, SERIES_KEYS).join(packs, "item_number", "left")
            .withColumn("planned_bottles", bottles)
            .select(*SERIES_KEYS, "item_number", "forecast_sales", "share", "bottle_price", "planned_bottles",
                    F.ceil(F.col("planned_bottles") / F.col("pack") - SPARE).cast("long").alias("cases")))


def series_without_items(totals: DataFrame, mix: DataFrame) -> DataFrame:
    """Forecast series that no item can be planned for, since none was sold in the year."""
    return totals.join(mix, SERIES_KEYS, "left_anti")
