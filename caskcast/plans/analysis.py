"""Series diagnostics: sparsity, intermittency, calendar effects and seasonality.

Most series are sparse (a few percent of days with sales), so the jobs work
from the sparse daily sums plus the calendar and the series count instead
of the dense grid wherever the answer allows it: a zero day is a spine day
without a non-zero sum, and a mean over the dense table is a sum over the
sparse rows divided by the number of dense rows, which the calendar gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskcast.functions.dates import DateLike, check_range, date_lit, spine_length, week_start
from caskcast.sources.schemas import SERIES_KEYS

FLAGS = ("is_weekend", "is_sunday", "is_holiday", "is_payday")


def spine_sums(sums: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Sparse daily sums restricted to the spine, with the sales as a decimal."""
    s, e = check_range(start, end)
    return sums.where(F.col("date").between(F.lit(s), F.lit(e)))


def series_sparsity(sums: DataFrame, series: DataFrame, weekly: DataFrame,
                    start: DateLike = "2017-01-01", end: DateLike = "2024-12-31") -> DataFrame:
    """Per series: zero days and weeks, their shares, sale-week range, longest zero run.

    ``sums`` are the sparse daily sums (``_sales``) of the cleaned lines,
    ``series`` the series keys and ``weekly`` the dense weekly table.  The
    longest zero run is a gaps-and-islands count over each series' own
    weeks, bounded by the spine length.
    """
    days = spine_length(start, end)
    s, e = check_range(start, end)
    weeks = (e - dt.timedelta(days=e.weekday()) - (s - dt.timedelta(days=s.weekday()))).days // 7 + 1
    nonzero = (spine_sums(sums, start, end).where(F.col("_sales") != 0)
               .groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_nz")))
    order = Window.partitionBy(*SERIES_KEYS).orderBy("week_start")
    by_zero = Window.partitionBy(*SERIES_KEYS, "_zero").orderBy("week_start")
    w = (weekly.select(*SERIES_KEYS, "week_start", (F.col("weekly_sales") == 0).alias("_zero"))
         .withColumn("_island", F.row_number().over(order) - F.row_number().over(by_zero)))
    runs = (w.where("_zero").groupBy(*SERIES_KEYS, "_island")
            .agg(F.count(F.lit(1)).alias("_run"))
            .groupBy(*SERIES_KEYS).agg(F.max("_run").cast("int").alias("longest_zero_run")))
    per_week = (w.groupBy(*SERIES_KEYS)
                .agg(F.count_if("_zero").alias("zero_weeks"),
                     F.min(F.when(~F.col("_zero"), F.col("week_start"))).alias("first_sale_week"),
                     F.max(F.when(~F.col("_zero"), F.col("week_start"))).alias("last_sale_week")))
    out = (series.join(nonzero, SERIES_KEYS, "left").join(per_week, SERIES_KEYS, "left")
           .join(runs, SERIES_KEYS, "left"))
    zero_days = (F.lit(days) - F.coalesce(F.col("_nz"), F.lit(0))).cast("bigint")
    return out.select(
        *SERIES_KEYS, zero_days.alias("zero_days"),
        (zero_days / F.lit(float(days))).alias("zero_day_share"),
        F.col("zero_weeks").cast("bigint").alias("zero_weeks"),
        (F.col("zero_weeks") / F.lit(float(weeks))).alias("zero_week_share"),
        "first_sale_week", "last_sale_week",
        F.coalesce(F.col("longest_zero_run"), F.lit(0)).alias("longest_zero_run"))


def intermittency(weekly: DataFrame, start: DateLike = "2017-01-02",
                  end: DateLike = "2024-12-23") -> DataFrame:
    """Classify weekly series by average demand interval and squared variation.

    adi = weeks / demand weeks; cv2 = (population sd / mean)^2 of demand-week
    sales.  Cut-offs 1.32 and 0.49 separate smooth, intermittent, erratic
    and lumpy demand.
    """
    rows = weekly.where(F.col("week_start").between(date_lit(start), date_lit(end)))
    y = F.col("weekly_sales").cast("double")
    pos = F.when(y > 0, y)
    per = (rows.groupBy(*SERIES_KEYS)
           .agg(F.count(F.lit(1)).alias("weeks_total"),
                F.count_if(y > 0).alias("demand_weeks"),
                F.stddev_pop(pos).alias("_sd"), F.avg(pos).alias("_mean")))
    adi = F.when(F.col("demand_weeks") > 0, F.col("weeks_total") / F.col("demand_weeks"))
    cv2 = F.when(F.col("demand_weeks") > 0, F.pow(F.col("_sd") / F.col("_mean"), 2))
    klass = (F.when(F.col("adi").isNull(), F.lit("no_demand"))
             .when((F.col("adi") < 1.32) & (F.col("cv2") < 0.49), F.lit("smooth"))
             .when((F.col("adi") >= 1.32) & (F.col("cv2") < 0.49), F.lit("intermittent"))
             .when((F.col("adi") < 1.32) & (F.col("cv2") >= 0.49), F.lit("erratic"))
             .otherwise(F.lit("lumpy")))
    return (per.select(*SERIES_KEYS, "weeks_total", "demand_weeks", adi.alias("adi"),
                       cv2.alias("cv2"))
            .withColumn("class", klass))


def calendar_effects(sums: DataFrame, series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean daily sales with and without each calendar flag, per category.

    The dense table has one row per series and spine day, so per category
    and flag the row counts are (series) x (flagged days), the day counts
    are scalar subqueries over the calendar, and the sums come from the
    sparse rows joined to the calendar (broadcast, bounded by the spine).
    No dense row is materialised.
    """
    total_days = calendar.select(F.count(F.lit(1))).scalar()
    flag_days = {f: calendar.select(F.sum(f)).scalar() for f in FLAGS}
    n_series = series.groupBy("category_name").agg(F.count(F.lit(1)).alias("_series"))
    joined = sums.select("category_name", "date", F.col("_sales")).join(F.broadcast(calendar), "date")
    per_cat = joined.groupBy("category_name").agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("_total"),
        *[F.coalesce(F.sum(F.when(F.col(f) == 1, F.col("_sales"))), F.lit(0)).alias(f"_{f}")
          for f in FLAGS])
    stacked = n_series.join(per_cat, "category_name", "left")
    rows = []
    for f in FLAGS:
        with_rows = F.col("_series") * flag_days[f]
        without_rows = F.col("_series") * (total_days - flag_days[f])
        s_with = F.coalesce(F.col(f"_{f}"), F.lit(0)).cast("double")
        s_without = (F.coalesce(F.col("_total"), F.lit(0)) - F.coalesce(F.col(f"_{f}"), F.lit(0))
                     ).cast("double")
        mean_with = F.when(with_rows > 0, s_with / with_rows)
        mean_without = F.when(without_rows > 0, s_without / without_rows)
        rows.append(F.struct(F.lit(f).alias("flag"), with_rows.cast("bigint").alias("days_with"),
                             mean_with.alias("mean_with"), mean_without.alias("mean_without")))
    out = stacked.select("category_name", F.explode(F.array(*rows)).alias("r")).select(
        "category_name", "r.*")
    lift = F.when((F.col("mean_without") != 0) & F.col("mean_with").isNotNull(),
                  F.col("mean_with") / F.col("mean_without"))
    return out.withColumn("lift", lift)


def order_weekdays(staged: DataFrame) -> DataFrame:
    """Per store and weekday: ordering days, sales and share of the store's sales."""
    per = (staged.where(F.col("store_number").isNotNull())
           .groupBy("store_number", F.dayofweek("date").alias("day_of_week"))
           .agg(F.count_distinct("date").alias("order_days"),
                F.coalesce(F.sum("sale_dollars"), F.lit(0)).cast("decimal(18,2)").alias("sales")))
    total = F.sum("sales").over(Window.partitionBy("store_number"))
    return per.withColumn("sales_share",
                          F.when(total != 0, F.col("sales").cast("double") / total.cast("double")))


def seasonal_index(sums: DataFrame, series: DataFrame, first_year: int = 2017,
                   last_year: int = 2024) -> DataFrame:
    """Monthly seasonal index per category relative to its average month.

    A month-year without sales contributes 0, so each month's average is the
    category's sales in that calendar month over all years divided by the
    number of years.
    """
    years = last_year - first_year + 1
    lo, hi = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    per = (sums.where(F.col("date").between(F.lit(lo), F.lit(hi)))
           .groupBy("category_name", F.month("date").alias("month"))
           .agg(F.sum("_sales").alias("_s")))
    cats = series.select("category_name").distinct()
    grid = cats.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    avg = (grid.join(per, ["category_name", "month"], "left")
           .select("category_name", "month",
                   (F.coalesce(F.col("_s"), F.lit(0)).cast("double") / F.lit(float(years)))
                   .alias("avg_month_sales")))
    mean = F.avg("avg_month_sales").over(Window.partitionBy("category_name"))
    return avg.withColumn("seasonal_index",
                          F.when(mean != 0, F.col("avg_month_sales") / mean))


def sales_quantiles(sums: DataFrame, start: DateLike = "2017-01-01",
                    end: DateLike = "2024-12-31", accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-zero series-days per category.

    Days with sales above zero are exactly the sparse rows with a positive
    sum, so the dense grid is never needed.  ``percentile_approx`` keeps a
    bounded summary per category; ``accuracy`` 10,000 bounds the rank error
    by n / 10,000.
    """
    pos = spine_sums(sums, start, end).where(F.col("_sales") > 0)
    q = F.percentile_approx(F.col("_sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (pos.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("nonzero_days"), q.alias("_q"))
            .select("category_name", "nonzero_days", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def _with_daily(sql: str) -> str:
    from caskcast.plans.features import BUILD_DAILY_MODEL_INPUT_SQL
    return "WITH daily AS (" + BUILD_DAILY_MODEL_INPUT_SQL.strip() + ")\n" + sql


def _with_weekly(sql: str) -> str:
    from caskcast.plans.features import BUILD_WEEKLY_MODEL_INPUT_SQL
    return "WITH weekly AS (" + BUILD_WEEKLY_MODEL_INPUT_SQL.strip() + ")\n" + sql


SERIES_SPARSITY_REPORT_SQL = _with_daily("""
, weekly AS (
  SELECT store_number, category_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
         sum(daily_sales) AS weekly_sales FROM daily GROUP BY 1, 2, 3),
z AS (
  SELECT *, weekly_sales = 0 AS zero,
         row_number() OVER (PARTITION BY store_number, category_name ORDER BY week_start)
         - row_number() OVER (PARTITION BY store_number, category_name, weekly_sales = 0
                              ORDER BY week_start) AS island
  FROM weekly),
runs AS (
  SELECT store_number, category_name, max(n) AS longest FROM (
    SELECT store_number, category_name, island, count(*) AS n FROM z WHERE zero
    GROUP BY 1, 2, 3) GROUP BY 1, 2),
d AS (SELECT store_number, category_name, count(*) FILTER (WHERE daily_sales = 0) AS zero_days
      FROM daily GROUP BY 1, 2),
w AS (SELECT store_number, category_name, count(*) FILTER (WHERE zero) AS zero_weeks,
             min(week_start) FILTER (WHERE NOT zero) AS first_sale_week,
             max(week_start) FILTER (WHERE NOT zero) AS last_sale_week
      FROM z GROUP BY 1, 2)
SELECT store_number, category_name, d.zero_days, d.zero_days / 2922.0 AS zero_day_share,
       w.zero_weeks, w.zero_weeks / 419.0 AS zero_week_share, first_sale_week, last_sale_week,
       CAST(coalesce(runs.longest, 0) AS INTEGER) AS longest_zero_run
FROM d JOIN w USING (store_number, category_name)
LEFT JOIN runs USING (store_number, category_name)
""")

INTERMITTENCY_CLASSES_SQL = _with_weekly("""
, s AS (
  SELECT store_number, category_name, count(*) AS weeks_total,
         count(*) FILTER (WHERE weekly_sales > 0) AS demand_weeks,
         stddev_pop(CAST(weekly_sales AS DOUBLE)) FILTER (WHERE weekly_sales > 0) AS sd,
         avg(CAST(weekly_sales AS DOUBLE)) FILTER (WHERE weekly_sales > 0) AS mean
  FROM weekly WHERE week_start BETWEEN DATE '2017-01-02' AND DATE '2024-12-23' GROUP BY 1, 2),
c AS (
  SELECT store_number, category_name, weeks_total, demand_weeks,
         CASE WHEN demand_weeks > 0 THEN weeks_total / demand_weeks END AS adi,
         CASE WHEN demand_weeks > 0 THEN pow(sd / mean, 2) END AS cv2 FROM s)
SELECT *, CASE WHEN adi IS NULL THEN 'no_demand'
               WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
               WHEN adi >= 1.32 AND cv2 < 0.49 THEN 'intermittent'
               WHEN adi < 1.32 AND cv2 >= 0.49 THEN 'erratic'
               ELSE 'lumpy' END AS class
FROM c
""")

CALENDAR_EFFECT_SUMMARY_SQL = _with_daily("""
, f AS (
  SELECT category_name, 'is_weekend' AS flag, is_weekend AS v, daily_sales FROM daily
  UNION ALL SELECT category_name, 'is_sunday', is_sunday, daily_sales FROM daily
  UNION ALL SELECT category_name, 'is_holiday', is_holiday, daily_sales FROM daily
  UNION ALL SELECT category_name, 'is_payday', is_payday, daily_sales FROM daily),
m AS (
  SELECT category_name, flag, count(*) FILTER (WHERE v = 1) AS days_with,
         avg(CAST(daily_sales AS DOUBLE)) FILTER (WHERE v = 1) AS mean_with,
         avg(CAST(daily_sales AS DOUBLE)) FILTER (WHERE v = 0) AS mean_without
  FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN mean_without <> 0 AND mean_with IS NOT NULL
               THEN mean_with / mean_without END AS lift
FROM m
""")

ORDER_WEEKDAY_PROFILE_SQL = """
WITH s AS (
  SELECT store_number, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         count(DISTINCT date) AS order_days,
         CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(18, 2)) AS sales
  FROM invoice_lines
  WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31' AND store_number IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CASE WHEN sum(sales) OVER (PARTITION BY store_number) <> 0
               THEN CAST(sales AS DOUBLE)
                    / CAST(sum(sales) OVER (PARTITION BY store_number) AS DOUBLE) END
          AS sales_share
FROM s
"""

CATEGORY_SEASONAL_INDEX_SQL = _with_daily("""
, ym AS (
  SELECT category_name, month, year, sum(daily_sales) AS s FROM daily GROUP BY 1, 2, 3),
a AS (SELECT category_name, month, CAST(sum(s) AS DOUBLE) / 8 AS avg_month_sales
      FROM ym GROUP BY 1, 2)
SELECT category_name, month, avg_month_sales,
       CASE WHEN avg(avg_month_sales) OVER (PARTITION BY category_name) <> 0
            THEN avg_month_sales / avg(avg_month_sales) OVER (PARTITION BY category_name)
       END AS seasonal_index
FROM a
""")
