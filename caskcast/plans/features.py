"""Feature tables: staged lines, the gap-free daily table and the weekly table.

The flow is

    invoice lines -> staged lines -> cleaned daily sums -> dense daily table
                                                        -> weekly table

Staging keeps the nine modelling columns for a year range and optional
store and category lists.  The daily build drops listed bad store names,
sets one name per store from the store directory, sums each series' day,
and gives every series every date of the range with zero-filled sums plus
calendar flags.  The weekly table sums Monday weeks.  ``weekly_direct``
reaches the same weekly table without the dense daily table, by summing
weeks first and filling only weekly gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions.calendar import daily_calendar, future_week_flags, weekly_calendar
from caskcast.functions.dates import DateLike, as_date, monday_of, week_start, year_bounds
from caskcast.functions.text import money_sum, round_money
from caskcast.operators.relational import exclude_listed_names, fill_gaps
from caskcast.sources.schemas import MONEY, SERIES_KEYS, STAGED_COLUMNS
from caskcast.sources import sinks

DAILY_COLUMNS = [
    "date", "store_number", "store_name", "category_name", "daily_sales", "daily_bottles",
    "daily_liters", "is_weekend", "is_sunday", "is_holiday", "is_payday", "month", "year",
]
WEEKLY_COLUMNS = [
    "week_start", "store_number", "category_name", "weekly_sales", "has_holiday",
    "has_payday", "days_in_week",
]


@dataclass(frozen=True)
class FeatureConfig:
    """Scope of the feature tables.

    ``first_year``/``last_year`` bound staging; ``spine_start``/``spine_end``
    bound the dense daily table (default: the same years).  Store and
    category lists of ``None`` mean no filter.
    """

    first_year: int = 2017
    last_year: int = 2024
    stores: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    spine_start: dt.date | None = None
    spine_end: dt.date | None = None
    stage_end: dt.date | None = None
    holiday_region: str = "US"
    extra: dict = field(default_factory=dict)

    @property
    def stage_bounds(self) -> tuple[dt.date, dt.date]:
        lo, hi = year_bounds(self.first_year, self.last_year)
        return lo, (self.stage_end or hi)

    @property
    def spine(self) -> tuple[dt.date, dt.date]:
        lo, hi = self.stage_bounds
        return (self.spine_start or lo), (self.spine_end or hi)

    def params(self) -> dict:
        d = asdict(self)
        d["stage_bounds"] = [str(x) for x in self.stage_bounds]
        d["spine"] = [str(x) for x in self.spine]
        return d


def extended_config(end: DateLike, base: FeatureConfig | None = None) -> FeatureConfig:
    """A config whose staged and daily ranges both end on ``end``."""
    base = base or FeatureConfig()
    e = as_date(end)
    return FeatureConfig(first_year=base.first_year, last_year=max(base.last_year, e.year),
                         stores=base.stores, categories=base.categories,
                         spine_start=base.spine[0], spine_end=e, stage_end=e,
                         holiday_region=base.holiday_region)


# ---------------------------------------------------------------- staging

def stage(lines: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Keep the nine modelling columns of lines within the scope.

    Dates are filtered on bounds (pushed into the Parquet scan), lists are
    exact text and a null never matches a list.  Nothing is de-duplicated.
    """
    lo, hi = config.stage_bounds
    cond = F.col("date").between(F.lit(lo), F.lit(hi))
    if config.stores is not None:
        cond = cond & F.col("store_number").isin(list(config.stores))
    if config.categories is not None:
        cond = cond & F.col("category_name").isin(list(config.categories))
    return lines.where(cond).select(*STAGED_COLUMNS)


STAGE_SALES_SQL = """
SELECT date, store_number, store_name, city, county, category_name, bottles_sold,
       sale_dollars, volume_sold_liters
FROM invoice_lines WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
"""


def write_staged(staged: DataFrame, path: str) -> None:
    """Replace the staged table: date folders, rows clustered by series key."""
    sinks.replace_table(staged, path, partition_by=["date"], cluster_by=SERIES_KEYS)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    from caskcast.sources.schemas import INVOICE_LINES
    import pyspark.sql.types as T
    by_name = {f.name: f for f in INVOICE_LINES.fields}
    schema = T.StructType([by_name[c] for c in STAGED_COLUMNS])
    return spark.read.schema(schema).parquet(path).select(*STAGED_COLUMNS)


def audit_staged(staged: DataFrame) -> DataFrame:
    """Per store, raw name and category: lines, date range and sales.

    A renamed or misspelt store shows several rows, which is what the audit
    is for.
    """
    return (staged.groupBy("store_number", "store_name", "category_name")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.min("date").alias("earliest"), F.max("date").alias("latest"),
                 round_money(F.sum("sale_dollars")).alias("total_sales")))


AUDIT_STAGED_SALES_SQL = """
SELECT store_number, store_name, category_name, count(*) AS total_rows,
       min(date) AS earliest, max(date) AS latest,
       CAST(round(sum(sale_dollars), 2) AS DECIMAL(18, 2)) AS total_sales
FROM invoice_lines WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- daily

def clean_lines(staged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop lines without a series key and lines under a listed bad name."""
    keyed = staged.where(F.col("store_number").isNotNull() & F.col("category_name").isNotNull())
    return exclude_listed_names(keyed, exclusions)


def daily_sums(cleaned: DataFrame) -> DataFrame:
    """Per series and day: sums of dollars, bottles and litres (nulls count as 0)."""
    return (cleaned.groupBy("store_number", "category_name", "date")
            .agg(F.sum("sale_dollars").alias("_sales"),
                 F.sum("bottles_sold").alias("_bottles"),
                 F.sum("volume_sold_liters").alias("_liters")))


def build_daily(staged: DataFrame, directory: DataFrame, exclusions: DataFrame,
                holidays: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The gap-free daily table of every series over the spine.

    Exclusions are applied to raw names before any renaming; the name of a
    series is its store's directory name (null when absent).  Each series
    gets every date of the spine, even before its first sale.  The lines are
    read once: days are summed and named while they are sparse, and each row
    is then repeated for the empty days after it, so the dense rows are never
    joined to a grid or shuffled.  The calendar (bounded by the spine) is
    broadcast.
    """
    start, end = config.spine
    dense = fill_gaps(named_sums(staged, directory, exclusions, config), SERIES_KEYS, "date",
                      ["daily_sales", "daily_bottles", "daily_liters"], start, end)
    cal = daily_calendar(staged.sparkSession, holidays, start, end, region=config.holiday_region)
    return dense.join(F.broadcast(cal), "date").select(*DAILY_COLUMNS)


def named_sums(staged: DataFrame, directory: DataFrame, exclusions: DataFrame,
               config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The rows of the daily table that have lines, with the directory's store names.

    A series with lines outside the spine also has a row without a date.
    """
    names = directory.select("store_number", "store_name").dropDuplicates(["store_number"])
    return (daily_sums(on_spine(clean_lines(staged, exclusions), *config.spine))
            .select(*SERIES_KEYS, "date", F.col("_sales").cast(MONEY).alias("daily_sales"),
                    F.col("_bottles").alias("daily_bottles"), F.col("_liters").cast(MONEY).alias("daily_liters"))
            .join(names, "store_number", "left"))


def on_spine(cleaned: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Lines with their date, or null outside the range: they still show that their series exists."""
    inside = F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return cleaned.withColumn("date", F.when(inside, F.col("date")))


BUILD_DAILY_MODEL_INPUT_SQL = """
WITH staged AS (
  SELECT * FROM invoice_lines
  WHERE date BETWEEN DATE '2017-01-01' AND DATE '2024-12-31'
    AND store_number IS NOT NULL AND category_name IS NOT NULL),
cleaned AS (
  SELECT s.* FROM staged s
  WHERE NOT EXISTS (
    SELECT 1 FROM name_exclusions e
    WHERE e.store_number = s.store_number
      AND (s.store_name IS NULL OR s.store_name = e.raw_store_name))),
sums AS (
  SELECT store_number, category_name, date, sum(sale_dollars) AS s, sum(bottles_sold) AS b,
         sum(volume_sold_liters) AS l
  FROM cleaned GROUP BY 1, 2, 3),
series AS (SELECT DISTINCT store_number, category_name FROM sums),
spine AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
hol AS (
  SELECT DISTINCT holiday_date FROM holiday_calendar
  WHERE region = 'US'
    AND holiday_name IN ('new_year_day', 'independence_day', 'thanksgiving', 'christmas_day'))
SELECT g.date, g.store_number, d.store_name, g.category_name,
       CAST(coalesce(x.s, 0) AS DECIMAL(18, 2)) AS daily_sales,
       CAST(coalesce(x.b, 0) AS BIGINT) AS daily_bottles,
       CAST(coalesce(x.l, 0) AS DECIMAL(18, 2)) AS daily_liters,
       CAST(CASE WHEN dayofweek(g.date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN dayofweek(g.date) = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_sunday,
       CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
       CAST(CASE WHEN day(g.date) IN (1, 15) THEN 1 ELSE 0 END AS INTEGER) AS is_payday,
       CAST(month(g.date) AS INTEGER) AS month, CAST(year(g.date) AS INTEGER) AS year
FROM (SELECT * FROM series, spine) g
LEFT JOIN sums x USING (store_number, category_name, date)
LEFT JOIN store_directory d ON d.store_number = g.store_number
LEFT JOIN hol h ON h.holiday_date = g.date
"""


def write_daily(daily: DataFrame, path: str) -> None:
    """Replace the daily table: date folders, rows clustered by series key."""
    sinks.replace_table(daily, path, partition_by=["date"], cluster_by=SERIES_KEYS)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    schema = ("date date, store_number string, store_name string, category_name string, "
              "daily_sales decimal(18,2), daily_bottles bigint, daily_liters decimal(18,2), "
              "is_weekend int, is_sunday int, is_holiday int, is_payday int, month int, "
              "year int")
    return spark.read.schema(schema).parquet(path).select(*DAILY_COLUMNS)


def audit_daily(daily: DataFrame) -> DataFrame:
    """Per series and name: rows, date range, sales and zero-sales days.

    Zero days count filled days as well as days whose returns cancel sales.
    """
    return (daily.groupBy("store_number", "store_name", "category_name")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.min("date").alias("earliest"), F.max("date").alias("latest"),
                 round_money(F.sum("daily_sales")).alias("total_sales"),
                 F.count_if(F.col("daily_sales") == 0).alias("zero_sales_days")))


def audit_sums(sums: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The same audit from the daily table's sparse rows alone: every other day is a zero-sales day."""
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    sales = F.when(F.col("date").isNotNull(), F.col("daily_sales"))
    return (sums.groupBy("store_number", "store_name", "category_name")
            .agg(round_money(F.coalesce(F.sum(sales), F.lit(0))).alias("total_sales"),
                 (F.lit(days) - F.count_if(sales != 0)).alias("zero_sales_days"))
            .select("store_number", "store_name", "category_name", F.lit(days).cast("bigint").alias("total_rows"),
                    F.lit(first).alias("earliest"), F.lit(last).alias("latest"), "total_sales", "zero_sales_days"))


# ---------------------------------------------------------------- weekly

def weekly_rollup(daily: DataFrame) -> DataFrame:
    """Sum the daily table into Monday weeks per series.

    A week holds a holiday or payday when any of its daily rows does;
    days_in_week shows the partial first and last weeks of the spine.
    """
    return (daily.groupBy("store_number", "category_name", week_start("date").alias("week_start"))
            .agg(F.sum("daily_sales").cast(MONEY).alias("weekly_sales"),
                 F.max("is_holiday").alias("has_holiday"),
                 F.max("is_payday").alias("has_payday"),
                 F.count(F.lit(1)).cast("int").alias("days_in_week"))
            .select(*WEEKLY_COLUMNS))


def weekly_direct(staged: DataFrame, exclusions: DataFrame, holidays: DataFrame,
                  config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The weekly table straight from staged lines, without the dense daily table.

    Lines are summed per series and week first, and only weekly gaps are
    filled (7 times fewer rows than the daily table has).  The weekly calendar,
    bounded by the spine, supplies the flags and day counts.
    """
    start, end = config.spine
    sums = (on_spine(clean_lines(staged, exclusions), start, end)
            .groupBy(*SERIES_KEYS, week_start("date").alias("week_start"))
            .agg(F.sum("sale_dollars").cast(MONEY).alias("weekly_sales")))
    dense = fill_gaps(sums, SERIES_KEYS, "week_start", ["weekly_sales"], monday_of(start), monday_of(end), 7)
    cal = weekly_calendar(staged.sparkSession, holidays, start, end, region=config.holiday_region)
    return dense.join(F.broadcast(cal), "week_start").select(*WEEKLY_COLUMNS)


BUILD_WEEKLY_MODEL_INPUT_SQL = """
WITH daily AS (""" + BUILD_DAILY_MODEL_INPUT_SQL.strip().replace("\n", "\n  ") + """)
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, store_number, category_name,
       CAST(sum(daily_sales) AS DECIMAL(18, 2)) AS weekly_sales,
       max(is_holiday) AS has_holiday, max(is_payday) AS has_payday,
       CAST(count(*) AS INTEGER) AS days_in_week
FROM daily GROUP BY 1, 2, 3
"""


def write_weekly(weekly: DataFrame, path: str) -> None:
    sinks.replace_table(weekly, path, cluster_by=SERIES_KEYS + ["week_start"])


def read_weekly(spark: SparkSession, path: str) -> DataFrame:
    schema = ("week_start date, store_number string, category_name string, "
              "weekly_sales decimal(18,2), has_holiday int, has_payday int, days_in_week int")
    return spark.read.schema(schema).parquet(path).select(*WEEKLY_COLUMNS)


# ---------------------------------------------------------------- future regressors

def model_series(staged: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The series that get a daily, weekly and model row: keys with a cleaned line."""
    return clean_lines(staged, exclusions).select(*SERIES_KEYS).distinct()


def future_regressors(weekly: DataFrame, holidays: DataFrame,
                      first_monday: DateLike = "2025-01-06",
                      last_monday: DateLike = "2025-03-31",
                      stores: Sequence[str] | None = None,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Future Monday weeks for every modelled series with holiday and payday flags.

    ``weekly`` is any table holding the series ``keys`` (the weekly table, or
    just its series).

    Every series gets the same flags, tested on the Monday itself.  The
    week list is bounded by its two dates and is attached to each series by
    generating the weeks per series, so no cross join is planned.
    """
    spark = weekly.sparkSession
    series = weekly.select(*keys)
    if stores is not None:
        series = series.where(F.col("store_number").isin(list(stores)))
    series = series.distinct()
    flags = future_week_flags(spark, holidays, first_monday, last_monday)
    s, e = as_date(first_monday), as_date(last_monday)
    grid = series.withColumn(
        "week_start", F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 7 DAYS"))))
    return (grid.join(F.broadcast(flags), "week_start")
            .select("week_start", *keys, "has_holiday", "has_payday"))


BUILD_FUTURE_REGRESSORS_SQL = """
WITH weekly AS (""" + BUILD_WEEKLY_MODEL_INPUT_SQL.strip().replace("\n", "\n  ") + """),
series AS (SELECT DISTINCT store_number, category_name FROM weekly),
weeks AS (
  SELECT CAST(d AS DATE) AS week_start
  FROM range(DATE '2025-01-06', DATE '2025-04-01', INTERVAL 7 DAY) t(d)),
hol AS (
  SELECT DISTINCT holiday_date FROM holiday_calendar
  WHERE region = 'US' AND holiday_name IN ('mlk_day', 'presidents_day', 'st_patricks_day'))
SELECT w.week_start, s.store_number, s.category_name,
       CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_holiday,
       CAST(CASE WHEN day(w.week_start) IN (1, 8, 15, 22) THEN 1 ELSE 0 END AS INTEGER)
         AS has_payday
FROM series s, weeks w LEFT JOIN hol h ON h.holiday_date = w.week_start
"""


def write_future(future: DataFrame, path: str) -> None:
    sinks.replace_table(future, path, cluster_by=SERIES_KEYS + ["week_start"])


def read_future(spark: SparkSession, path: str) -> DataFrame:
    schema = ("week_start date, store_number string, category_name string, has_holiday int, "
              "has_payday int")
    return spark.read.schema(schema).parquet(path)


AUDIT_MODEL_INPUT_SQL = """
WITH daily AS (""" + BUILD_DAILY_MODEL_INPUT_SQL.strip().replace("\n", "\n  ") + """)
SELECT store_number, store_name, category_name, count(*) AS total_rows, min(date) AS earliest,
       max(date) AS latest, CAST(round(sum(daily_sales), 2) AS DECIMAL(18, 2)) AS total_sales,
       count(*) FILTER (WHERE daily_sales = 0) AS zero_sales_days
FROM daily GROUP BY 1, 2, 3
"""
