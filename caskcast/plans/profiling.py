"""Exploratory profiles of the raw invoice lines.

These jobs read the whole table as delivered (repeats and corrections
included) and help choose the modelling scope: years with complete
coverage, the categories and stores worth modelling.  All of them are
single aggregations that Spark runs with map-side partial aggregation, so
a store holding a tenth of all lines costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskcast.functions.dates import utc_date, year_bounds
from caskcast.functions.text import money_sum, money_sum_zero, round_money
from caskcast.operators.relational import top_k

# Categories checked for year coverage and used to scope the store ranking.
DEFAULT_CATEGORIES = ("HOUSE VODKAS", "BLENDED WHISKIES", "SPICED RUMS")

# Sketches of 2^16 registers: a standard error of 0.3%, and none for small counts.
SKETCH_BITS = 16


def sketched(values: F.Column | str) -> F.Column:
    """An estimate of the number of distinct values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, SKETCH_BITS))


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` lines with all their columns, to see what the data looks like."""
    return lines.limit(n)


def _sales_billions(col: str = "sale_dollars") -> F.Column:
    return F.round(F.sum(col) / F.lit(1_000_000_000), 2).cast("double")


def profile(lines: DataFrame, approximate: bool = False) -> DataFrame:
    """One row: date range, line count, distinct stores and categories, sales in billions.

    With ``approximate`` the distinct counts come from HyperLogLog++ sketches,
    whose memory does not grow with the number of stores.
    """
    if approximate:
        stores, cats = sketched("store_number"), sketched("category_name")
    else:
        stores = F.count_distinct("store_number")
        cats = F.count_distinct("category_name")
    return lines.agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.count(F.lit(1)).alias("total_rows"),
        stores.alias("total_stores"),
        cats.alias("total_categories"),
        _sales_billions().alias("total_sales_billions"),
    )


PROFILE_SALES_SQL = """
SELECT min(date) AS earliest_date, max(date) AS latest_date, count(*) AS total_rows,
       count(DISTINCT store_number) AS total_stores,
       count(DISTINCT category_name) AS total_categories,
       CAST(round(CAST(sum(sale_dollars) AS DECIMAL(38, 2)) / 1000000000, 2) AS DOUBLE)
         AS total_sales_billions
FROM invoice_lines
"""


def since_year(lines: DataFrame, first_year: int) -> DataFrame:
    """Lines dated on or after 1 January of ``first_year`` (null dates drop)."""
    return lines.where(F.col("date") >= F.lit(year_bounds(first_year, first_year)[0]))


def top_categories(lines: DataFrame, first_year: int = 2020, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest sales since ``first_year``, with bottles."""
    agg = (since_year(lines, first_year).groupBy("category_name")
           .agg(round_money(F.sum("sale_dollars")).alias("total_sales"),
                F.sum("bottles_sold").alias("total_bottles")))
    return top_k(agg, "total_sales", k, ["category_name"])


TOP_CATEGORIES_SQL = """
SELECT category_name, CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS total_sales,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles
FROM invoice_lines WHERE date >= DATE '2020-01-01'
GROUP BY category_name
ORDER BY total_sales DESC NULLS LAST, category_name ASC NULLS FIRST
LIMIT 10
"""


def _store_sales(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("store_number", "store_name", "city")
            .agg(round_money(F.sum("sale_dollars")).alias("total_sales")))


def top_stores(lines: DataFrame, first_year: int = 2020, k: int = 10) -> DataFrame:
    """The ``k`` (store, name, city) groups with the highest sales since ``first_year``.

    Names are taken as typed, so a renamed or misspelt store ranks as
    several groups.
    """
    return top_k(_store_sales(since_year(lines, first_year)), "total_sales", k,
                 ["store_number", "store_name", "city"])


TOP_STORES_SQL = """
SELECT store_number, store_name, city,
       CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS total_sales
FROM invoice_lines WHERE date >= DATE '2020-01-01'
GROUP BY store_number, store_name, city
ORDER BY total_sales DESC NULLS LAST, store_number NULLS FIRST, store_name NULLS FIRST,
         city NULLS FIRST
LIMIT 10
"""


def top_stores_in_scope(lines: DataFrame, first_year: int = 2017, last_year: int = 2024,
                        categories: Sequence[str] = DEFAULT_CATEGORIES,
                        k: int = 10) -> DataFrame:
    """As ``top_stores``, within a year range and a category list."""
    lo, hi = year_bounds(first_year, last_year)
    scoped = lines.where(F.col("date").between(F.lit(lo), F.lit(hi))
                         & F.col("category_name").isin(list(categories)))
    return top_k(_store_sales(scoped), "total_sales", k,
                 ["store_number", "store_name", "city"])


TOP_STORES_IN_SCOPE_SQL = """
SELECT store_number, store_name, city,
       CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS total_sales
FROM invoice_lines
WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
  AND category_name IN ('HOUSE VODKAS', 'BLENDED WHISKIES', 'SPICED RUMS')
GROUP BY store_number, store_name, city
ORDER BY total_sales DESC NULLS LAST, store_number NULLS FIRST, store_name NULLS FIRST,
         city NULLS FIRST
LIMIT 10
"""


def category_year_coverage(lines: DataFrame,
                           categories: Sequence[str] = DEFAULT_CATEGORIES,
                           approximate: bool = False) -> DataFrame:
    """Per chosen category and year: active stores, trading days and sales.

    Shows which years are complete enough to model.  With ``approximate``
    the two distinct counts come from sketches.
    """
    if approximate:
        stores, days = sketched("store_number"), sketched(F.unix_date("date"))
    else:
        stores = F.count_distinct("store_number")
        days = F.count_distinct("date")
    return (lines.where(F.col("category_name").isin(list(categories)) & F.col("date").isNotNull())
            .groupBy("category_name", F.year("date").alias("year"))
            .agg(stores.alias("active_stores"), days.alias("trading_days"),
                 round_money(F.sum("sale_dollars")).alias("annual_sales"))
            .orderBy("category_name", "year"))


CATEGORY_YEAR_COVERAGE_SQL = """
SELECT category_name, CAST(year(date) AS INTEGER) AS year,
       count(DISTINCT store_number) AS active_stores, count(DISTINCT date) AS trading_days,
       CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS annual_sales
FROM invoice_lines
WHERE category_name IN ('HOUSE VODKAS', 'BLENDED WHISKIES', 'SPICED RUMS') AND date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per sale month, how many days lines take to arrive after their sale date.

    lag is the number of days from ``date`` to the UTC date of ``loaded_at``.
    """
    lag = F.datediff(utc_date("loaded_at"), F.col("date"))
    return (lines.where(F.col("date").isNotNull())
            .select(F.trunc("date", "month").alias("month_start"), lag.alias("lag"))
            .groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("rows_total"),
                 F.count_if(F.col("lag") <= 3).alias("on_time"),
                 F.count_if(F.col("lag").between(4, 28)).alias("late_4_to_28"),
                 F.count_if(F.col("lag") > 28).alias("late_over_28"),
                 F.count_if(F.col("lag") < 0).alias("negative_lag"),
                 F.max("lag").cast("int").alias("max_lag"))
            .orderBy("month_start"))


LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT date_trunc('month', date)::DATE AS month_start,
         (CAST(timezone('UTC', loaded_at) AS DATE) - date) AS lag
  FROM invoice_lines WHERE date IS NOT NULL)
SELECT month_start, count(*) AS rows_total,
       count(*) FILTER (WHERE lag <= 3) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 4 AND 28) AS late_4_to_28,
       count(*) FILTER (WHERE lag > 28) AS late_over_28,
       count(*) FILTER (WHERE lag < 0) AS negative_lag,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY month_start ORDER BY month_start
"""


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Per load batch: rows, exact repeats, corrections of earlier lines, load times.

    A correction is a line id of the batch that also occurs anywhere with a
    smaller ``loaded_at``.  The first load time of every id is found with one
    aggregation over ids; no row is compared with any other row directly.
    """
    first_seen = lines.groupBy("invoice_line_id").agg(F.min("loaded_at").alias("_first_loaded"))
    versions = (lines.groupBy("batch_id", "invoice_line_id", "loaded_at")
                .agg(F.count(F.lit(1)).alias("_copies")))
    per_id = (versions.join(first_seen, "invoice_line_id")
              .groupBy("batch_id", "invoice_line_id")
              .agg(F.sum("_copies").alias("_rows"),
                   F.count(F.lit(1)).alias("_pairs"),
                   F.max(F.col("loaded_at") > F.col("_first_loaded")).alias("_corrects"),
                   F.min("loaded_at").alias("_lo"), F.max("loaded_at").alias("_hi")))
    return (per_id.groupBy("batch_id")
            .agg(F.sum("_rows").alias("rows_total"),
                 (F.sum("_rows") - F.sum("_pairs")).alias("repeats"),
                 F.count_if(F.col("_corrects")).alias("corrections"),
                 F.min("_lo").alias("first_loaded_at"),
                 F.max("_hi").alias("last_loaded_at")))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH first_seen AS (
  SELECT invoice_line_id, min(loaded_at) AS first_loaded FROM invoice_lines GROUP BY 1),
b AS (
  SELECT batch_id, count(*) AS rows_total,
         count(*) - count(DISTINCT (invoice_line_id, loaded_at)) AS repeats,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM invoice_lines GROUP BY batch_id),
c AS (
  SELECT l.batch_id, count(DISTINCT l.invoice_line_id) AS corrections
  FROM invoice_lines l JOIN first_seen f USING (invoice_line_id)
  WHERE l.loaded_at > f.first_loaded GROUP BY l.batch_id)
SELECT b.batch_id, b.rows_total, b.repeats, coalesce(c.corrections, 0) AS corrections,
       b.first_loaded_at, b.last_loaded_at
FROM b LEFT JOIN c USING (batch_id)
"""


def sampled_category_sales(lines: DataFrame, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimate each category's sales from an independent Bernoulli sample of lines.

    Each line is kept with probability ``rate``; the kept sales are scaled by
    ``1 / rate``.  A line is kept by a hash of the seed, its file and its row
    there, so the same rows stay however the files are split.  ``lines`` must
    be read from files.
    """
    if not 0 < rate <= 1:
        raise ValueError("rate must lie in (0, 1]")
    place = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    kept = lines.where(place < int(rate * (1 << 40))).select("category_name", "sale_dollars")
    return (kept.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("sampled_lines"),
                 (F.coalesce(F.sum("sale_dollars"), F.lit(0)).cast("double") / F.lit(rate))
                 .alias("est_sales")))


def heavy_stores(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stores holding at least ``min_share`` of all sales, with their sales and share.

    One aggregation per store with map-side combining; the grand total is a
    scalar subquery over that small per-store result, so no row is paired
    with any other and nothing passes through one task.
    """
    per_store = (lines.where(F.col("store_number").isNotNull())
                 .groupBy("store_number")
                 .agg(F.coalesce(F.sum("sale_dollars"), F.lit(0)).alias("_sales")))
    total = per_store.select(F.sum("_sales")).scalar()
    share = F.col("_sales").cast("double") / total.cast("double")
    return (per_store.select("store_number", F.col("_sales").cast("double").alias("est_sales"),
                             share.alias("est_share"))
            .where(F.col("est_share") >= F.lit(min_share)))


APPROX_HEAVY_STORES_SQL = """
WITH s AS (
  SELECT store_number, coalesce(sum(sale_dollars), 0) AS sales
  FROM invoice_lines WHERE store_number IS NOT NULL GROUP BY 1)
SELECT store_number, CAST(sales AS DOUBLE) AS est_sales,
       CAST(sales AS DOUBLE) / (SELECT CAST(sum(sales) AS DOUBLE) FROM s) AS est_share
FROM s WHERE CAST(sales AS DOUBLE) / (SELECT CAST(sum(sales) AS DOUBLE) FROM s) >= 0.01
"""
