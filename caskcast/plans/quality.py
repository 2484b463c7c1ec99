"""Data-quality reports and the validated, current views of the invoice lines.

The feed is dirty by nature: lines arrive twice, corrections re-deliver a
line id with new amounts, names are typed in several ways and some stores
or items are missing from the reference tables.  These jobs measure each
fault and produce the clean inputs (valid lines, current versions) that
incremental and streaming refreshes build on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import utc_date, week_start
from caskcast.functions.text import money_sum_zero, normalise_name, round_money
from caskcast.operators.relational import latest_versions
from caskcast.sources.schemas import MONEY

# Validation rules in the order a failing line reports them.
RULES = ("null_date", "null_store", "null_category", "null_bottles", "zero_bottles",
         "date_after_load", "sign_mismatch")


def _opposite_sign(measure: str) -> Column:
    return (F.col(measure).isNotNull()
            & ((F.col(measure) * F.col("bottles_sold")) < F.lit(0)))


def first_broken_rule() -> Column:
    """The first validation rule a line breaks, or null for a valid line."""
    c = F.col
    checks = [
        ("null_date", c("date").isNull()),
        ("null_store", c("store_number").isNull()),
        ("null_category", c("category_name").isNull()),
        ("null_bottles", c("bottles_sold").isNull()),
        ("zero_bottles", c("bottles_sold") == 0),
        ("date_after_load", c("date") > utc_date(c("loaded_at"))),
        ("sign_mismatch", _opposite_sign("sale_dollars") | _opposite_sign("volume_sold_liters")),
    ]
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", first_broken_rule())


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines that pass every rule, all columns unchanged."""
    return with_reason(lines).where(F.col("reason").isNull()).drop("reason")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that break a rule, with the first rule they break."""
    return with_reason(lines).where(F.col("reason").isNotNull())


VALID_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
  AND bottles_sold IS NOT NULL AND bottles_sold <> 0
  AND date <= CAST(timezone('UTC', loaded_at) AS DATE)
  AND (sale_dollars IS NULL OR sale_dollars * bottles_sold >= 0)
  AND (volume_sold_liters IS NULL OR volume_sold_liters * bottles_sold >= 0)
"""

QUARANTINE_SQL = """
SELECT *, CASE
    WHEN date IS NULL THEN 'null_date'
    WHEN store_number IS NULL THEN 'null_store'
    WHEN category_name IS NULL THEN 'null_category'
    WHEN bottles_sold IS NULL THEN 'null_bottles'
    WHEN bottles_sold = 0 THEN 'zero_bottles'
    WHEN date > CAST(timezone('UTC', loaded_at) AS DATE) THEN 'date_after_load'
    WHEN (sale_dollars IS NOT NULL AND sale_dollars * bottles_sold < 0)
      OR (volume_sold_liters IS NOT NULL AND volume_sold_liters * bottles_sold < 0)
      THEN 'sign_mismatch'
  END AS reason
FROM invoice_lines
WHERE date IS NULL OR store_number IS NULL OR category_name IS NULL OR bottles_sold IS NULL
   OR bottles_sold = 0 OR date > CAST(timezone('UTC', loaded_at) AS DATE)
   OR (sale_dollars IS NOT NULL AND sale_dollars * bottles_sold < 0)
   OR (volume_sold_liters IS NOT NULL AND volume_sold_liters * bottles_sold < 0)
"""


LATEST_LINE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) AS rn
  FROM invoice_lines) WHERE rn = 1
"""


def daily_latest(current: DataFrame) -> DataFrame:
    """Sparse daily sums per series from current line versions.

    Lines without a date, store or category are dropped; nothing is filled.
    """
    keyed = current.where(F.col("date").isNotNull() & F.col("store_number").isNotNull()
                          & F.col("category_name").isNotNull())
    return (keyed.groupBy("store_number", "category_name", "date")
            .agg(money_sum_zero("sale_dollars").alias("daily_sales"),
                 F.coalesce(F.sum("bottles_sold"), F.lit(0)).cast("bigint").alias("daily_bottles"),
                 money_sum_zero("volume_sold_liters").alias("daily_liters"),
                 F.count(F.lit(1)).alias("lines")))


DAILY_SALES_LATEST_SQL = """
WITH cur AS (""" + LATEST_LINE_VERSIONS_SQL.strip() + """)
SELECT store_number, category_name, date,
       CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(18, 2)) AS daily_sales,
       CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS daily_bottles,
       CAST(coalesce(sum(volume_sold_liters), 0) AS DECIMAL(18, 2)) AS daily_liters,
       count(*) AS lines
FROM cur WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
GROUP BY 1, 2, 3
"""


def store_name_history(lines: DataFrame) -> DataFrame:
    """Every name each store used on its lines, with first and last dates.

    name_count (distinct non-null names of the store) is computed per store
    and joined back, so only one aggregate per store is shuffled.
    """
    keyed = lines.where(F.col("store_number").isNotNull())
    per_name = (keyed.groupBy("store_number", "store_name")
                .agg(F.count(F.lit(1)).alias("rows_total"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     round_money(F.sum("sale_dollars")).alias("total_sales")))
    w = Window.partitionBy("store_number")
    return per_name.withColumn("name_count", F.count("store_name").over(w))


STORE_NAME_HISTORY_SQL = """
WITH p AS (
  SELECT store_number, store_name, count(*) AS rows_total, min(date) AS first_date,
         max(date) AS last_date, CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS total_sales
  FROM invoice_lines WHERE store_number IS NOT NULL GROUP BY 1, 2)
SELECT p.*, count(store_name) OVER (PARTITION BY store_number) AS name_count FROM p
"""


def derive_store_names(lines: DataFrame, exclusions: DataFrame, directory: DataFrame) -> DataFrame:
    """One canonical name per store from its own lines, compared with the directory.

    The canonical name is the normalised name whose latest date is latest;
    ties go to more lines, then to the alphabetically least name.  Lines
    are first reduced to one row per store and normalised name, then the
    winner per store is a max over a struct of the ranking keys.
    """
    ex = exclusions.select("store_number", F.col("raw_store_name").alias("store_name")).distinct()
    usable = (lines.where(F.col("store_number").isNotNull() & F.col("store_name").isNotNull()
                          & F.col("date").isNotNull()
                          & (F.col("date") <= utc_date("loaded_at")))
              .select("store_number", "store_name", "date")
              .join(ex, ["store_number", "store_name"], "left_anti"))
    per_name = (usable.groupBy("store_number", normalise_name("store_name").alias("name"))
                .agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("n")))
    # Rank on (last date, rows) with a max, then take the least name among
    # the names that tie on both.
    best = (per_name.groupBy("store_number")
            .agg(F.max(F.struct("last", "n")).alias("_top")))
    canonical = (per_name.join(best, "store_number")
                 .where((F.col("last") == F.col("_top.last")) & (F.col("n") == F.col("_top.n")))
                 .groupBy("store_number").agg(F.min("name").alias("canonical_name")))
    names = directory.select("store_number", F.col("store_name").alias("directory_name"))
    return (canonical.join(names, "store_number", "left")
            .withColumn("agrees", F.coalesce(F.col("canonical_name") == F.col("directory_name"),
                                             F.lit(False))))


DERIVE_STORE_NAME_MAP_SQL = """
WITH u AS (
  SELECT l.store_number, upper(regexp_replace(trim(l.store_name), ' {2,}', ' ', 'g')) AS name,
         l.date
  FROM invoice_lines l
  WHERE l.store_number IS NOT NULL AND l.store_name IS NOT NULL AND l.date IS NOT NULL
    AND l.date <= CAST(timezone('UTC', l.loaded_at) AS DATE)
    AND NOT EXISTS (SELECT 1 FROM name_exclusions e
                    WHERE e.store_number = l.store_number AND e.raw_store_name = l.store_name)),
p AS (SELECT store_number, name, max(date) AS last, count(*) AS n FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY last DESC, n DESC, name)
           AS rk FROM p)
SELECT r.store_number, r.name AS canonical_name, d.store_name AS directory_name,
       coalesce(r.name = d.store_name, false) AS agrees
FROM r LEFT JOIN store_directory d USING (store_number) WHERE rk = 1
"""


def category_variants(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Raw category spellings, their normal form, and whether the catalog knows it."""
    raw = (lines.where(F.col("category_name").isNotNull())
           .groupBy("category_name").agg(F.count(F.lit(1)).alias("rows_total"))
           .withColumn("normal_name", normalise_name("category_name")))
    w = Window.partitionBy("normal_name")
    catalog = (products.select(F.col("category_name").alias("normal_name")).distinct()
               .withColumn("in_catalog", F.lit(True)))
    return (raw.withColumn("variant_count", F.count(F.lit(1)).over(w))
            .join(catalog, "normal_name", "left")
            .select("category_name", "normal_name", "rows_total", "variant_count",
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


CATEGORY_NAME_VARIANTS_SQL = """
WITH r AS (
  SELECT category_name, count(*) AS rows_total,
         upper(regexp_replace(trim(category_name), ' {2,}', ' ', 'g')) AS normal_name
  FROM invoice_lines WHERE category_name IS NOT NULL GROUP BY category_name)
SELECT category_name, normal_name, rows_total,
       count(*) OVER (PARTITION BY normal_name) AS variant_count,
       normal_name IN (SELECT category_name FROM products) AS in_catalog
FROM r
"""


def directory_mismatches(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Stores with lines but no directory row, or with lines outside their open dates.

    Lines are summed per store and date first, so the directory join sees
    one row per store-day rather than one per line.
    """
    per_day = (lines.where(F.col("store_number").isNotNull() & F.col("date").isNotNull())
               .groupBy("store_number", "date").agg(F.count(F.lit(1)).alias("_n")))
    d = directory.select("store_number", "opened_on", "closed_on", F.lit(True).alias("_in"))
    joined = per_day.join(d, "store_number", "left")
    before = F.when(F.col("date") < F.col("opened_on"), F.col("_n")).otherwise(0)
    after = F.when(F.col("date") > F.col("closed_on"), F.col("_n")).otherwise(0)
    per_store = (joined.groupBy("store_number")
                 .agg(F.coalesce(F.max("_in"), F.lit(False)).alias("in_directory"),
                      F.sum("_n").alias("rows_total"),
                      F.sum(before).cast("bigint").alias("rows_before_open"),
                      F.sum(after).cast("bigint").alias("rows_after_close"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return per_store.where(~F.col("in_directory") | (F.col("rows_before_open") > 0)
                           | (F.col("rows_after_close") > 0))


DIRECTORY_MISMATCH_REPORT_SQL = """
WITH s AS (
  SELECT l.store_number, d.store_number IS NOT NULL AS in_directory, count(*) AS rows_total,
         count(*) FILTER (WHERE l.date < d.opened_on) AS rows_before_open,
         count(*) FILTER (WHERE l.date > d.closed_on) AS rows_after_close,
         min(l.date) AS first_date, max(l.date) AS last_date
  FROM invoice_lines l LEFT JOIN store_directory d USING (store_number)
  WHERE l.store_number IS NOT NULL AND l.date IS NOT NULL
  GROUP BY l.store_number, d.store_number IS NOT NULL)
SELECT * FROM s WHERE NOT in_directory OR rows_before_open > 0 OR rows_after_close > 0
"""


def line_consistency(lines: DataFrame) -> DataFrame:
    """Lines whose dollars or litres disagree with bottles times price or size."""
    expected_dollars = (F.col("bottles_sold") * F.col("state_bottle_retail")).cast(MONEY)
    expected_liters = F.round(
        F.col("bottles_sold").cast("decimal(20,0)") * F.col("bottle_volume_ml").cast("decimal(10,0)")
        / F.lit(1000), 2).cast(MONEY)
    checked = (lines.select("invoice_line_id", "loaded_at", "bottles_sold", "sale_dollars",
                            "volume_sold_liters",
                            expected_dollars.alias("expected_dollars"),
                            expected_liters.alias("expected_liters"))
               .withColumn("dollars_mismatch", F.coalesce(
                   F.col("sale_dollars") != F.col("expected_dollars"), F.lit(False)))
               .withColumn("volume_mismatch", F.coalesce(
                   F.col("volume_sold_liters") != F.col("expected_liters"), F.lit(False))))
    return (checked.where(F.col("dollars_mismatch") | F.col("volume_mismatch"))
            .select("invoice_line_id", "loaded_at", "dollars_mismatch", "volume_mismatch",
                    "expected_dollars", "expected_liters")
            .dropDuplicates(["invoice_line_id", "loaded_at"]))


LINE_CONSISTENCY_CHECK_SQL = """
WITH c AS (
  SELECT DISTINCT invoice_line_id, loaded_at,
         coalesce(sale_dollars <> CAST(bottles_sold * state_bottle_retail AS DECIMAL(18, 2)),
                  false) AS dollars_mismatch,
         coalesce(volume_sold_liters <> CAST(round(CAST(bottles_sold AS DECIMAL(20, 0))
                  * bottle_volume_ml / 1000, 2) AS DECIMAL(18, 2)), false) AS volume_mismatch,
         CAST(bottles_sold * state_bottle_retail AS DECIMAL(18, 2)) AS expected_dollars,
         CAST(round(CAST(bottles_sold AS DECIMAL(20, 0)) * bottle_volume_ml / 1000, 2)
              AS DECIMAL(18, 2)) AS expected_liters
  FROM invoice_lines)
SELECT * FROM c WHERE dollars_mismatch OR volume_mismatch
"""


def catalog_mismatches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Items missing from the catalog or sold under another category.

    Lines are reduced to (item, category) counts before the catalog join.
    """
    per_cat = (lines.groupBy("item_number", "category_name")
               .agg(F.count(F.lit(1)).alias("_n")))
    cat = products.select("item_number", F.col("category_name").alias("catalog_category"),
                          F.lit(True).alias("_in"))
    joined = per_cat.join(cat, "item_number", "left")
    mismatch = (F.col("_in") & F.col("category_name").isNotNull()
                & (F.col("category_name") != F.col("catalog_category")))
    per_item = (joined.groupBy("item_number")
                .agg(F.coalesce(F.max("_in"), F.lit(False)).alias("in_catalog"),
                     F.sum("_n").alias("rows_total"),
                     F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).cast("bigint")
                     .alias("mismatched_rows"),
                     F.max("catalog_category").alias("catalog_category")))
    return per_item.where(~F.col("in_catalog") | (F.col("mismatched_rows") > 0))


CATALOG_MISMATCH_REPORT_SQL = """
WITH s AS (
  SELECT l.item_number, p.item_number IS NOT NULL AS in_catalog, count(*) AS rows_total,
         count(*) FILTER (WHERE p.item_number IS NOT NULL AND l.category_name IS NOT NULL
                          AND l.category_name <> p.category_name) AS mismatched_rows,
         max(p.category_name) AS catalog_category
  FROM invoice_lines l LEFT JOIN products p USING (item_number)
  GROUP BY l.item_number, p.item_number IS NOT NULL)
SELECT * FROM s WHERE NOT in_catalog OR mismatched_rows > 0
"""


def exclusion_impact(staged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Lines and sales each listed bad name removes, null-named lines included.

    Staged lines are first reduced to one row per store and raw name, so the
    join with the exclusion list moves only those sums.
    """
    per_name = (staged.groupBy("store_number", "store_name")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.coalesce(F.sum("sale_dollars"), F.lit(0)).alias("_s")))
    named = per_name.where(F.col("store_name").isNotNull())
    nulls = (per_name.where(F.col("store_name").isNull())
             .select("store_number", F.col("_n").alias("_nn"), F.col("_s").alias("_ns")))
    ex = exclusions.select("store_number", "raw_store_name").distinct()
    joined = (ex.join(named, (ex.store_number == named.store_number)
                      & (ex.raw_store_name == named.store_name), "left")
              .select(ex.store_number, ex.raw_store_name, named._n, named._s)
              .join(nulls, "store_number", "left"))
    return joined.select(
        "store_number", "raw_store_name",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("named_rows"),
        F.coalesce(F.col("_nn"), F.lit(0)).cast("bigint").alias("null_name_rows"),
        (F.coalesce(F.col("_s"), F.lit(0)) + F.coalesce(F.col("_ns"), F.lit(0))).cast(MONEY)
        .alias("removed_sales"))


EXCLUSION_IMPACT_REPORT_SQL = """
WITH s AS (SELECT * FROM invoice_lines WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'),
e AS (SELECT DISTINCT store_number, raw_store_name FROM name_exclusions)
SELECT e.store_number, e.raw_store_name,
       (SELECT count(*) FROM s WHERE s.store_number = e.store_number
          AND s.store_name = e.raw_store_name) AS named_rows,
       (SELECT count(*) FROM s WHERE s.store_number = e.store_number
          AND s.store_name IS NULL) AS null_name_rows,
       CAST((SELECT coalesce(sum(sale_dollars), 0) FROM s WHERE s.store_number = e.store_number
          AND (s.store_name = e.raw_store_name OR s.store_name IS NULL)) AS DECIMAL(18, 2))
         AS removed_sales
FROM e
"""


def weekly_all_rows_vs_latest(lines: DataFrame) -> DataFrame:
    """Series-weeks whose sales change when repeats and superseded versions go.

    Both sides are weekly sums; the current side is computed from the
    latest versions.  A full outer join of two weekly aggregates finds the
    differences, a key missing on one side counting as 0.
    """
    def weekly(df: DataFrame, name: str) -> DataFrame:
        keyed = df.where(F.col("date").isNotNull() & F.col("store_number").isNotNull()
                         & F.col("category_name").isNotNull())
        return (keyed.groupBy("store_number", "category_name",
                              week_start("date").alias("week_start"))
                .agg(F.coalesce(F.sum("sale_dollars"), F.lit(0)).alias(name)))
    every = weekly(lines, "all_rows_sales")
    cur = weekly(latest_versions(lines), "latest_sales")
    keys = ["store_number", "category_name", "week_start"]
    j = (every.join(cur, keys, "full")
         .withColumn("_one_sided", F.col("all_rows_sales").isNull()
                     | F.col("latest_sales").isNull()))
    a = F.coalesce(F.col("all_rows_sales"), F.lit(0)).cast(MONEY)
    b = F.coalesce(F.col("latest_sales"), F.lit(0)).cast(MONEY)
    return (j.where(F.col("_one_sided") | (a != b))
            .select(*keys, a.alias("all_rows_sales"), b.alias("latest_sales"),
                    (a - b).cast(MONEY).alias("difference")))


CORRECTION_IMPACT_WEEKLY_SQL = """
WITH cur AS (""" + LATEST_LINE_VERSIONS_SQL.strip() + """),
a AS (
  SELECT store_number, category_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
         coalesce(sum(sale_dollars), 0) AS s
  FROM invoice_lines
  WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
  GROUP BY 1, 2, 3),
b AS (
  SELECT store_number, category_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
         coalesce(sum(sale_dollars), 0) AS s
  FROM cur WHERE date IS NOT NULL AND store_number IS NOT NULL AND category_name IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT store_number, category_name, week_start,
       CAST(coalesce(a.s, 0) AS DECIMAL(18, 2)) AS all_rows_sales,
       CAST(coalesce(b.s, 0) AS DECIMAL(18, 2)) AS latest_sales,
       CAST(coalesce(a.s, 0) - coalesce(b.s, 0) AS DECIMAL(18, 2)) AS difference
FROM a FULL JOIN b USING (store_number, category_name, week_start)
WHERE a.s IS NULL OR b.s IS NULL OR a.s <> b.s
"""


def ingest(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate delivered lines and store valid and invalid rows apart.

    Each row is labelled with its first broken rule; valid rows go to the
    clean table unchanged and invalid rows, with their reason, to the
    quarantine table.  Every input row lands in exactly one of the two.
    Returns the clean table as read back.
    """
    from caskcast.sources import sinks
    labelled = with_reason(lines)
    sinks.replace_table(labelled.where(F.col("reason").isNull()).drop("reason"), clean_path)
    sinks.replace_table(labelled.where(F.col("reason").isNotNull()), quarantine_path)
    spark = lines.sparkSession
    from caskcast.sources.schemas import INVOICE_LINES
    return spark.read.schema(INVOICE_LINES).parquet(clean_path)
