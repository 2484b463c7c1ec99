"""Calendar features shared by every series.

Flags are computed once on a date spine whose size is fixed by its bounds
(2,922 rows for 2017-2024) and then joined to series rows by date, with a
broadcast since the spine can never grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskcast.functions.dates import DateLike, check_range, date_spine, week_start
from caskcast.functions.text import flag

# Holidays that mark a historical day as a holiday: region US, actual or
# observed date.
MODEL_HOLIDAY_REGION = "US"
MODEL_HOLIDAYS = ("new_year_day", "independence_day", "thanksgiving", "christmas_day")

# Holidays that mark a future Monday week, matched on the Monday itself.
FUTURE_WEEK_HOLIDAYS = ("mlk_day", "presidents_day", "st_patricks_day")

# Paydays: days of month flagged in the daily table, and days of month
# a future Monday is tested against.
PAYDAYS = (1, 15)
FUTURE_WEEK_PAYDAYS = (1, 8, 15, 22)


def holiday_dates(holidays: DataFrame, region: str = MODEL_HOLIDAY_REGION,
                  names: tuple[str, ...] = MODEL_HOLIDAYS) -> DataFrame:
    """Distinct dates of the named holidays of a region, actual or observed."""
    return (holidays
            .where((F.col("region") == region) & F.col("holiday_name").isin(list(names)))
            .select(F.col("holiday_date").alias("date"))
            .distinct())


def add_calendar_flags(df: DataFrame, date_col: str = "date",
                       paydays: tuple[int, ...] = PAYDAYS) -> DataFrame:
    """Add is_weekend (Saturday, Sunday), is_sunday, is_payday, month and year."""
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return (df
            .withColumn("is_weekend", flag(dow.isin(1, 7)))
            .withColumn("is_sunday", flag(dow == 1))
            .withColumn("is_payday", flag(F.dayofmonth(d).isin(list(paydays))))
            .withColumn("month", F.month(d))
            .withColumn("year", F.year(d)))


def daily_calendar(spark: SparkSession, holidays: DataFrame, start: DateLike,
                   end: DateLike, region: str = MODEL_HOLIDAY_REGION,
                   names: tuple[str, ...] = MODEL_HOLIDAYS,
                   paydays: tuple[int, ...] = PAYDAYS) -> DataFrame:
    """Every day from ``start`` to ``end`` with weekday and calendar flags.

    Columns: date, day_of_week (1 Sunday to 7 Saturday), is_weekend,
    is_sunday, is_payday, is_holiday, month, year.  Repeated calendar rows
    collapse, so they change nothing.
    """
    spine = date_spine(spark, start, end)
    hol = holiday_dates(holidays, region, names).withColumn("hit", F.lit(1))
    cal = (add_calendar_flags(spine, paydays=paydays)
           .join(F.broadcast(hol), "date", "left")
           .withColumn("is_holiday", flag(F.col("hit") == 1))
           .withColumn("day_of_week", F.dayofweek("date")))
    return cal.select("date", "day_of_week", "is_weekend", "is_sunday", "is_payday",
                      "is_holiday", "month", "year")


def weekly_calendar(spark: SparkSession, holidays: DataFrame, start: DateLike,
                    end: DateLike, **kw) -> DataFrame:
    """Roll a daily calendar from ``start`` to ``end`` up to Monday weeks.

    Columns: week_start, has_holiday, has_payday, days_in_week (days of the
    range inside the week, so partial first and last weeks are visible).
    """
    cal = daily_calendar(spark, holidays, start, end, **kw)
    return (cal.groupBy(week_start("date").alias("week_start"))
            .agg(F.max("is_holiday").alias("has_holiday"),
                 F.max("is_payday").alias("has_payday"),
                 F.count(F.lit(1)).cast("int").alias("days_in_week")))


def weekly_calendar_flags(spark: SparkSession, holidays: DataFrame,
                          first_monday: DateLike = "2016-12-26",
                          last_monday: DateLike = "2025-03-31") -> DataFrame:
    """Holiday and payday flags per Monday week, one rule for past and future.

    has_holiday: some day Monday to Sunday is a model holiday; has_payday:
    the week holds the 1st or the 15th.  Weeks past the last Monday are
    evaluated in full, so a future week is flagged like a past one.
    """
    s, e = check_range(first_monday, last_monday)
    for d in (s, e):
        if d.weekday() != 0:
            raise ValueError(f"{d} is not a Monday")
    weeks = weekly_calendar(spark, holidays, s, e + dt.timedelta(days=6))
    return weeks.select("week_start", "has_holiday", "has_payday")


def future_week_flags(spark: SparkSession, holidays: DataFrame, first_monday: DateLike,
                      last_monday: DateLike, region: str = MODEL_HOLIDAY_REGION,
                      names: tuple[str, ...] = FUTURE_WEEK_HOLIDAYS,
                      paydays: tuple[int, ...] = FUTURE_WEEK_PAYDAYS) -> DataFrame:
    """Flags of future Monday weeks, tested on the Monday itself.

    has_holiday: the Monday is listed as one of ``names``; has_payday: the
    Monday's day of month is in ``paydays``.
    """
    weeks = date_spine(spark, first_monday, last_monday, step="week", name="week_start")
    hol = (holiday_dates(holidays, region, names)
           .select(F.col("date").alias("week_start"), F.lit(1).alias("hit")))
    return (weeks.join(F.broadcast(hol), "week_start", "left")
            .select("week_start",
                    flag(F.col("hit") == 1).alias("has_holiday"),
                    flag(F.dayofmonth("week_start").isin(list(paydays))).alias("has_payday")))


def holiday_week_indicators(spark: SparkSession, holidays: DataFrame,
                            region: str = MODEL_HOLIDAY_REGION,
                            first_monday: DateLike = "2016-12-26",
                            last_monday: DateLike = "2025-03-31") -> DataFrame:
    """One row per Monday week and holiday of a region with a date in that week.

    is_observed_only is 1 when only observed rows of the holiday fall in the
    week.  The holiday table is small and fixed in size (about 200 rows).
    """
    s, e = check_range(first_monday, last_monday)
    hol = (holidays.where(F.col("region") == region)
           .select(week_start("holiday_date").alias("week_start"), "holiday_name",
                   "is_observed")
           .where(F.col("week_start").between(F.lit(s), F.lit(e))))
    return (hol.groupBy("week_start", "holiday_name")
            .agg(flag(~F.bool_or(~F.col("is_observed"))).alias("is_observed_only")))


DAILY_CALENDAR_SQL = """
WITH spine AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
hol AS (
  SELECT DISTINCT holiday_date FROM holiday_calendar
  WHERE region = 'US'
    AND holiday_name IN ('new_year_day', 'independence_day', 'thanksgiving', 'christmas_day'))
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN dayofweek(date) = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_sunday,
       CAST(CASE WHEN day(date) IN (1, 15) THEN 1 ELSE 0 END AS INTEGER) AS is_payday,
       CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year
FROM spine LEFT JOIN hol h ON h.holiday_date = spine.date
"""

WEEKLY_CALENDAR_FLAGS_SQL = """
WITH spine AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2016-12-26', DATE '2025-04-07', INTERVAL 1 DAY) t(d)),
hol AS (
  SELECT DISTINCT holiday_date FROM holiday_calendar
  WHERE region = 'US'
    AND holiday_name IN ('new_year_day', 'independence_day', 'thanksgiving', 'christmas_day'))
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(max(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS has_holiday,
       CAST(max(CASE WHEN day(date) IN (1, 15) THEN 1 ELSE 0 END) AS INTEGER) AS has_payday
FROM spine LEFT JOIN hol h ON h.holiday_date = spine.date
GROUP BY 1
"""

HOLIDAY_WEEK_INDICATORS_SQL = """
SELECT CAST(date_trunc('week', holiday_date) AS DATE) AS week_start, holiday_name,
       CAST(CASE WHEN bool_or(NOT is_observed) THEN 0 ELSE 1 END AS INTEGER) AS is_observed_only
FROM holiday_calendar
WHERE region = 'US'
  AND CAST(date_trunc('week', holiday_date) AS DATE) BETWEEN DATE '2016-12-26' AND DATE '2025-03-31'
GROUP BY 1, 2
"""
